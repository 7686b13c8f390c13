WITH answers AS (
    SELECT request_id, count(DISTINCT attempt) AS attempts, bool_or(http_status IN (200, 201)) AS written,
           min(answered_at) FILTER (http_status IN (200, 201)) AS confirmed_at
    FROM bulk_response
    GROUP BY request_id
)
SELECT index_name, date_trunc('hour', sent_at) AS sent_hour, count(*) AS requests,
       count(*) FILTER (written) AS succeeded,
       count(*) FILTER (attempts > 0 AND written IS NOT TRUE) AS failed,
       count(*) FILTER (attempts IS NULL) AS unanswered, count(*) FILTER (attempts > 1) AS retried,
       max((wait - (wait % 1000 + 1000) % 1000) // 1000) AS max_wait_ms
FROM (
    SELECT *, epoch_us(confirmed_at) - epoch_us(sent_at) AS wait
    FROM unique_requests LEFT JOIN answers USING (request_id)
)
GROUP BY index_name, sent_hour
