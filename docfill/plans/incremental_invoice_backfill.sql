SELECT * FROM fresh_documents
