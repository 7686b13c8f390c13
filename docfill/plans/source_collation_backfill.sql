SELECT * FROM fee_documents
UNION ALL
SELECT pay_no, NULL, user_id, amount_value, 1, millis, pay_no, 0, 'wallet_account_record', '1'
FROM loose_topups ANTI JOIN fee_documents ON doc_id = pay_no
