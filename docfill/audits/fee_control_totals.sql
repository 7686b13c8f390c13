WITH screened AS (
    SELECT *, CASE WHEN pay_biz IS DISTINCT FROM 4 THEN 'other_business'
                   WHEN status IS DISTINCT FROM 2 THEN 'not_paid'
                   WHEN millis IS NULL THEN 'bad_time'
                   WHEN amount_value IS NULL THEN 'bad_amount'
                   WHEN coalesce(trade_no, '') = '' THEN 'written_keyless' END AS early
    FROM payment_rows
)
SELECT outcome, count(*) AS row_count, TRY_CAST(coalesce(sum(amount_value), 0) AS BIGINT) AS total_amount
FROM (
    SELECT amount_value,
           coalesce(early, CASE WHEN id < max(id) OVER (PARTITION BY early, trade_no)
                                THEN 'superseded' ELSE 'written' END) AS outcome
    FROM screened
)
GROUP BY outcome
