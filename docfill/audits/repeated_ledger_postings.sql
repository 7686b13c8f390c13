SELECT id, pay_no, first_value(id) OVER copies AS original_id, row_number() OVER copies AS copy_no
FROM wallet_account_record
WHERE pay_no <> ''
WINDOW copies AS (PARTITION BY pay_no, wallet_no, amount, booked_time, pay_status, operate_type,
                               operate_des, refund_status ORDER BY id)
QUALIFY copy_no > 1
