WITH marked AS (
    SELECT *, row_number() OVER document = 1 OR body IS DISTINCT FROM lag(body) OVER document AS starts
    FROM unique_requests
    WHERE doc_id <> ''
    WINDOW document AS (PARTITION BY index_name, doc_id ORDER BY request_id)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY index_name, doc_id ORDER BY request_id) AS version_no
    FROM marked
)
SELECT index_name, doc_id, version_no, min(request_id) AS from_request_id,
       lead(min(request_id)) OVER (PARTITION BY index_name, doc_id ORDER BY version_no) AS until_request_id,
       max(sent_at) FILTER (starts) AS sent_at, body, count(*) AS writes
FROM numbered
GROUP BY index_name, doc_id, version_no, body
