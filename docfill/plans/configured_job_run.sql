WITH writes AS (
    SELECT 0 AS run_no, 'wallet_user_id' AS index_name, doc_id FROM wallet_user_id
    UNION ALL SELECT 0, 'invoice', doc_id FROM invoice
    UNION ALL SELECT 1, 'wallet_user_id', doc_id FROM lookup_documents
    UNION ALL SELECT 2, 'invoice', doc_id FROM topup_documents
    UNION ALL SELECT 3, 'invoice', doc_id FROM fee_documents
), marked AS (
    SELECT *, run_no = min(run_no) OVER (PARTITION BY index_name, doc_id) AS creates FROM writes
)
SELECT r.run_no, r.job_name, r.index_name,
       count(*) FILTER (w.run_no = r.run_no) AS documents,
       count(*) FILTER (w.run_no = r.run_no AND creates) AS created,
       count(*) FILTER (w.run_no = r.run_no AND NOT creates) AS replaced,
       (SELECT count(*) FROM rejected_rows WHERE form = r.job_name) AS rejected,
       CASE WHEN r.index_name IS NOT NULL
            THEN count(*) FILTER (w.run_no <= r.run_no AND creates) END AS stored_after
FROM (VALUES (1, 'user_account', 'wallet_user_id'), (2, 'wallet_account_record', 'invoice'),
             (3, 'pay_record', 'invoice'), (4, 'unknown', NULL)) r (run_no, job_name, index_name)
LEFT JOIN marked w ON w.index_name = r.index_name
GROUP BY r.run_no, r.job_name, r.index_name
