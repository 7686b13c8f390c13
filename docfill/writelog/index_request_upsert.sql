SELECT index_name, target AS doc_id, request_id, body, count(*) OVER document AS writes
FROM (
    SELECT *, CASE WHEN doc_id <> '' THEN doc_id ELSE 'auto:index_request:' || request_id END AS target
    FROM unique_requests
)
WINDOW document AS (PARTITION BY index_name, target)
QUALIFY request_id = max(request_id) OVER document
