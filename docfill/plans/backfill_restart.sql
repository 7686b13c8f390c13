SELECT * FROM fee_documents
UNION ALL
SELECT * FROM invoice ANTI JOIN fee_documents USING (doc_id)
