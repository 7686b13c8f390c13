SELECT 'invoice' AS index_name, doc_id,
       '{' || concat_ws(',', '"applicationId":' || to_json(application_id),
                        '"costCount":' || cost_count, '"costType":' || cost_type,
                        '"form":' || to_json(form), '"payTime":' || pay_time, '"status":' || status,
                        '"tradeNo":' || to_json(trade_no), '"userId":' || to_json(user_id),
                        '"version":' || to_json(version)) || '}' AS body
FROM invoice
