SELECT doc_id,
       CASE WHEN NOT is_stored THEN 'insert' WHEN NOT is_fresh THEN 'keep'
            WHEN differing = '' THEN 'same' ELSE 'replace' END AS effect,
       CASE WHEN effect = 'replace' THEN differing END AS changed_columns, stored_status,
       coalesce(effect = 'replace' AND stored_status IN (1, 2, 9), false) AS reopens
FROM (
    SELECT coalesce(f.doc_id, s.doc_id) AS doc_id, f.doc_id IS NOT NULL AS is_fresh,
           s.doc_id IS NOT NULL AS is_stored, s.status AS stored_status,
           concat_ws(',',
               CASE WHEN f.application_id IS DISTINCT FROM s.application_id THEN 'application_id' END,
               CASE WHEN f.cost_count IS DISTINCT FROM s.cost_count THEN 'cost_count' END,
               CASE WHEN f.cost_type IS DISTINCT FROM s.cost_type THEN 'cost_type' END,
               CASE WHEN f.form IS DISTINCT FROM s.form THEN 'form' END,
               CASE WHEN f.pay_time IS DISTINCT FROM s.pay_time THEN 'pay_time' END,
               CASE WHEN f.status IS DISTINCT FROM s.status THEN 'status' END,
               CASE WHEN f.trade_no IS DISTINCT FROM s.trade_no THEN 'trade_no' END,
               CASE WHEN f.user_id IS DISTINCT FROM s.user_id THEN 'user_id' END,
               CASE WHEN f.version IS DISTINCT FROM s.version THEN 'version' END) AS differing
    FROM fresh_documents f FULL JOIN invoice s ON s.doc_id = f.doc_id
)
