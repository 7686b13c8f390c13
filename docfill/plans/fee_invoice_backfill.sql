SELECT * FROM fee_documents
