SELECT user_id, count(*) AS row_count, min(p.id) AS first_id, max(p.id) AS last_id,
       TRY_CAST(coalesce(sum(amount_value), 0) AS BIGINT) AS total_amount
FROM payment_rows p ANTI JOIN user_account a ON a.id = p.user_id
WHERE paid_fee
GROUP BY user_id
