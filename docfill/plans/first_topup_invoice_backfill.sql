SELECT * FROM topup_documents
