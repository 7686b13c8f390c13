SELECT request_id, index_name, doc_id, sent_at
FROM unique_requests r
WHERE sent_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM bulk_response a
    WHERE a.request_id = r.request_id AND a.http_status IN (200, 201)
      AND a.answered_at BETWEEN r.sent_at AND r.sent_at + INTERVAL 10 MINUTE
)
