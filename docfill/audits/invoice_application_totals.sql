SELECT application_id, count(*) AS documents,
       TRY_CAST(coalesce(sum(cost_count), 0) AS BIGINT) AS total_amount,
       count(DISTINCT [user_id]) AS user_count, count(DISTINCT [status]) AS status_count,
       min(nullif(pay_time, 0)) AS first_time, max(nullif(pay_time, 0)) AS last_time,
       user_count = 1 AND status_count = 1 AS consistent
FROM invoice
WHERE application_id <> ''
GROUP BY application_id
