WITH paid AS (
    SELECT id, trade_no, pay_biz, amount_value AS amount
    FROM payment_rows WHERE status = 2 AND pay_biz IS NOT NULL AND amount_value > 0
), medians AS (
    SELECT pay_biz, amount AS median_amount FROM paid
    QUALIFY row_number() OVER (PARTITION BY pay_biz ORDER BY amount)
            = (count(*) OVER (PARTITION BY pay_biz) + 1) // 2
)
SELECT * FROM paid JOIN medians USING (pay_biz) WHERE amount > 20 * median_amount::HUGEINT
