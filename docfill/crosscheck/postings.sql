-- The ledger with converted values, and what its codes and its payment say about each posting.
SELECT l.*, a.amount_value, t.clock, t.millis, t.time_state,
       coalesce(pay_status = 2 AND operate_type = 1 AND operate_des = '首次充值', false) AS first_topup,
       coalesce(operate_type = 4 AND refund_status IN (0, 1, 2), false) AS blocking,
       bool_or(blocking) OVER (PARTITION BY pay_no) AS refunded,
       id = min(id) OVER (PARTITION BY pay_no) AS represents
FROM wallet_account_record l
LEFT JOIN parsed_amounts a ON a.raw = l.amount
JOIN parsed_times t ON t.raw IS NOT DISTINCT FROM l.booked_time
