SELECT doc_id, user_id, cost_count, pay_time FROM topup_documents
