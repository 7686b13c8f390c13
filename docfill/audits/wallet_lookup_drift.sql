SELECT * FROM (
    SELECT coalesce(s.doc_id, a.id::VARCHAR) AS doc_id,
           CASE WHEN s.doc_id IS NULL THEN CASE WHEN a.wallet_no <> '' THEN 'missing' END
                WHEN a.id IS NULL THEN 'no_account'
                WHEN coalesce(a.wallet_no, '') = '' THEN 'no_wallet'
                WHEN s.wallet_no IS DISTINCT FROM a.wallet_no THEN 'wrong_wallet'
                WHEN s.user_id IS DISTINCT FROM s.doc_id THEN 'wrong_user' END AS drift,
           a.wallet_no AS account_wallet, s.wallet_no AS stored_wallet
    FROM user_account a FULL JOIN wallet_user_id s ON s.doc_id = a.id::VARCHAR
)
WHERE drift IS NOT NULL
