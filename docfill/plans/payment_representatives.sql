SELECT *, count(*) OVER payment AS row_count,
       count(*) FILTER (operate_type = 4 AND refund_status IN (0, 1, 2)) OVER payment AS blocking_refunds
FROM wallet_account_record
WINDOW payment AS (PARTITION BY pay_no)
QUALIFY id = min(id) OVER payment
