SELECT * FROM fresh_documents
UNION ALL
SELECT * FROM invoice ANTI JOIN fresh_documents USING (doc_id)
