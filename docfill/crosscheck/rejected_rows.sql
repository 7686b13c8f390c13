SELECT form, id AS source_id,
       CASE WHEN millis IS NULL THEN 'bad_time' ELSE 'bad_amount' END AS reason,
       CASE WHEN millis IS NULL THEN booked_time ELSE amount END AS raw_value
FROM (
    SELECT 'wallet_account_record' AS form, id, amount, booked_time, amount_value, millis
    FROM topup_candidates
    UNION ALL
    SELECT 'pay_record', id, fee_amount, pay_time, amount_value, millis FROM payment_rows WHERE paid_fee
)
WHERE millis IS NULL OR amount_value IS NULL
