SELECT * FROM fee_documents
UNION ALL
SELECT * FROM topup_documents ANTI JOIN fee_documents USING (doc_id)
