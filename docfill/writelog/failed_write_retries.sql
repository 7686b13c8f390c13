WITH answers AS (
    SELECT request_id, count(DISTINCT attempt) AS attempts, bool_or(http_status IN (200, 201)) AS succeeded,
           last(http_status ORDER BY attempt) AS last_status
    FROM bulk_response
    GROUP BY request_id
)
SELECT request_id, index_name, doc_id, coalesce(attempts, 0) AS attempts, last_status,
       CASE WHEN doc_id <> '' AND request_id < max(request_id) OVER (PARTITION BY index_name, doc_id)
            THEN 'superseded'
            WHEN last_status IS NULL OR last_status = 429 OR last_status >= 500 THEN 'retry'
            ELSE 'dead_letter' END AS decision
FROM unique_requests LEFT JOIN answers USING (request_id)
QUALIFY succeeded IS NOT TRUE
