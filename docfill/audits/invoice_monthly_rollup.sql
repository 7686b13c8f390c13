SELECT (3 - bit_count(grouping(pay_month, cost_type, status)))::INT AS depth, pay_month, cost_type, status,
       count(*) AS documents, count(DISTINCT user_id) AS user_count,
       TRY_CAST(coalesce(sum(cost_count), 0) AS BIGINT) AS total_amount
FROM (
    SELECT *, CASE WHEN pay_time <> 0 AND pay_time BETWEEN -62135625600000 AND 253402271999999
                   THEN strftime(epoch_ms(pay_time + 28800000), '%Y-%m') ELSE 'unknown' END AS pay_month
    FROM invoice
)
GROUP BY ROLLUP (pay_month, cost_type, status)
