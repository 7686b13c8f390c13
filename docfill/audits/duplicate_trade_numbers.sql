SELECT trade_no, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id,
       count(DISTINCT user_id) AS user_count, count(DISTINCT amount_value) AS amount_count,
       user_count > 1 OR amount_count > 1 AS conflicting
FROM payment_rows
WHERE paid_fee AND trade_no <> ''
GROUP BY trade_no
HAVING count(*) > 1
