-- The payment rows with converted values.
SELECT p.*, a.amount_value, t.clock, t.millis, coalesce(pay_biz = 4 AND status = 2, false) AS paid_fee
FROM pay_record p
LEFT JOIN parsed_amounts a ON a.raw = p.fee_amount
JOIN parsed_times t ON t.raw IS NOT DISTINCT FROM p.pay_time
