SELECT from_status, to_status, count(*) AS writes, count(DISTINCT doc_id) AS documents,
       coalesce(to_status = 0 AND from_status IN (1, 2, 9), false) AS is_reset
FROM (
    SELECT doc_id, TRY_CAST(integer_value AS INT) AS to_status,
           coalesce(lag(to_status) OVER (PARTITION BY doc_id ORDER BY request_id), invoice.status) AS from_status
    FROM json_members LEFT JOIN invoice USING (doc_id)
    WHERE index_name = 'invoice' AND doc_id <> '' AND key = 'status' AND to_status IS NOT NULL
)
GROUP BY from_status, to_status
