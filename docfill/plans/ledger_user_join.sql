SELECT l.id AS ledger_id, a.id AS user_id, wallet_no, pay_no, amount, booked_time
FROM wallet_account_record l JOIN user_account a USING (wallet_no)
WHERE wallet_no <> ''
