WITH present AS (
    SELECT 'wallet_account_record' AS form, id AS source_id FROM changed_wallet_account_record
    UNION ALL
    SELECT 'pay_record', id FROM changed_pay_record
), candidates AS (
    SELECT 'wallet_account_record' AS form, id AS source_id, pay_no AS doc_id, user_id, amount_value, millis
    FROM changed_topup_candidates
    UNION ALL
    SELECT 'pay_record', id, CASE WHEN trade_no <> '' THEN trade_no ELSE 'auto:pay_record:' || id END,
           user_id, amount_value, millis
    FROM changed_payment_rows WHERE paid_fee
), winners AS (
    SELECT * FROM candidates WHERE amount_value IS NOT NULL AND millis IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY form = 'pay_record' DESC, source_id DESC) = 1
)
SELECT form, source_id,
       CASE WHEN p.form IS NULL THEN 'deleted' WHEN c.form IS NULL THEN 'not_selected'
            WHEN r.form IS NOT NULL THEN 'still_rejected' WHEN w.form IS NULL THEN 'superseded'
            ELSE 'loaded' END AS outcome,
       r.reason, r.raw_value, w.doc_id, w.user_id::VARCHAR AS user_id, w.amount_value AS cost_count,
       w.millis AS pay_time
FROM rejected_rows q
LEFT JOIN present p USING (form, source_id)
LEFT JOIN candidates c USING (form, source_id)
LEFT JOIN changed_rejected_rows r USING (form, source_id)
LEFT JOIN winners w USING (form, source_id)
