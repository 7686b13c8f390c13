SELECT i.user_id, w.wallet_no, count(*) FILTER (status = 0) AS open_documents,
       TRY_CAST(coalesce(sum(cost_count) FILTER (status = 0), 0) AS BIGINT) AS open_amount,
       TRY_CAST(coalesce(sum(cost_count) FILTER (status = 1), 0) AS BIGINT) AS in_progress_amount,
       TRY_CAST(coalesce(sum(cost_count) FILTER (status = 2), 0) AS BIGINT) AS invoiced_amount,
       TRY_CAST(coalesce(sum(cost_count) FILTER (status = 9), 0) AS BIGINT) AS refunded_amount,
       min(pay_time) FILTER (status = 0 AND pay_time <> 0) AS oldest_open_time
FROM invoice i LEFT JOIN wallet_user_id w ON w.doc_id = i.user_id
WHERE i.user_id <> ''
GROUP BY i.user_id, w.wallet_no
