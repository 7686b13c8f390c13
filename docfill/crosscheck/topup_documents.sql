SELECT pay_no AS doc_id, NULL::VARCHAR AS application_id, user_id::VARCHAR AS user_id,
       amount_value AS cost_count, 1 AS cost_type, millis AS pay_time, pay_no AS trade_no,
       0 AS status, 'wallet_account_record' AS form, '1' AS version
FROM topup_candidates
WHERE amount_value IS NOT NULL AND millis IS NOT NULL
