SELECT doc_id,
       first_value(doc_id) OVER (fee ORDER BY CASE status WHEN 2 THEN 0 WHEN 1 THEN 1 ELSE 2 END, doc_id)
           AS keep_doc_id,
       count(*) OVER fee AS copies, status, doc_id <> keep_doc_id AS surplus
FROM invoice
WHERE form = 'pay_record' AND coalesce(trade_no, '') = ''
WINDOW fee AS (PARTITION BY user_id, cost_count, cost_type, pay_time)
QUALIFY copies > 1
