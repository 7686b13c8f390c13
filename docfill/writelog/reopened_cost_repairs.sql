WITH writes AS (
    SELECT doc_id, request_id, TRY_CAST(integer_value AS INT) AS status
    FROM json_members
    WHERE index_name = 'invoice' AND doc_id <> '' AND key = 'status' AND status IS NOT NULL
), latest AS (
    SELECT DISTINCT ON (doc_id) * FROM writes ORDER BY request_id DESC
), handled AS (
    SELECT DISTINCT ON (doc_id) * FROM writes WHERE status IN (1, 2, 9) ORDER BY request_id DESC
)
SELECT latest.doc_id, latest.request_id AS last_request_id, handled.request_id AS handled_request_id,
       handled.status AS handled_status, r.body
FROM latest
JOIN handled ON handled.doc_id = latest.doc_id
JOIN unique_requests r ON r.request_id = handled.request_id
WHERE latest.status = 0
