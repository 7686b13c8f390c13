SELECT CASE WHEN trade_no <> '' THEN trade_no ELSE 'auto:pay_record:' || id END AS doc_id,
       NULL::VARCHAR AS application_id, user_id::VARCHAR AS user_id, amount_value AS cost_count,
       1 AS cost_type, millis AS pay_time, trade_no, 0 AS status, 'pay_record' AS form, '1' AS version
FROM payment_rows
WHERE paid_fee AND amount_value IS NOT NULL AND millis IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY id DESC) = 1
