SELECT * FROM lookup_documents
