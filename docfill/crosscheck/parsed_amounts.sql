-- Every valid amount text of the source tables, with its value.
SELECT raw, TRY_CAST(raw AS BIGINT) AS amount_value
FROM (SELECT amount AS raw FROM wallet_account_record UNION SELECT fee_amount FROM pay_record)
WHERE regexp_full_match(raw, '[+-]?[0-9]+')
