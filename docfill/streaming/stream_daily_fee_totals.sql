SELECT clock::DATE AS pay_day, pay_biz, count(*) AS payments,
       TRY_CAST(sum(amount_value) AS BIGINT) AS total_amount
FROM (
    SELECT DISTINCT trade_no, CASE WHEN coalesce(trade_no, '') = '' THEN id END, pay_biz, amount_value, clock
    FROM payment_rows
    WHERE status = 2 AND amount_value IS NOT NULL AND clock IS NOT NULL
)
GROUP BY pay_day, pay_biz
