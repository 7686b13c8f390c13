SELECT * FROM lookup_documents
UNION ALL
SELECT * FROM wallet_user_id ANTI JOIN lookup_documents USING (doc_id)
