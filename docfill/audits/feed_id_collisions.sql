SELECT doc_id, t.user_id AS topup_user_id, t.cost_count AS topup_amount, t.pay_time AS topup_time,
       f.user_id AS fee_user_id, f.cost_count AS fee_amount, f.pay_time AS fee_time,
       coalesce(t.user_id = f.user_id, false) AS same_user
FROM topup_documents t JOIN fee_documents f USING (doc_id)
