SELECT * FROM wallet_account_record WHERE id IN (SELECT id FROM postings WHERE NOT refunded)
