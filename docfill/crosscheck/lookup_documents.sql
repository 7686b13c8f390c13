SELECT id::VARCHAR AS doc_id, id::VARCHAR AS user_id, wallet_no FROM user_account WHERE wallet_no <> ''
