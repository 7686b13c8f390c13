WITH fields AS (
    SELECT request_id,
           bool_or(kind <> 'null' AND CASE
               WHEN key IN ('applicationId', 'userId', 'tradeNo', 'form', 'version') THEN text_value IS NULL
               WHEN key IN ('costCount', 'payTime') THEN integer_value IS NULL
               WHEN key IN ('costType', 'status') THEN TRY_CAST(integer_value AS INT) IS NULL
               ELSE false END) AS mistyped,
           max(text_value) FILTER (key = 'applicationId') AS application_id,
           max(text_value) FILTER (key = 'userId') AS user_id,
           max(integer_value) FILTER (key = 'costCount') AS cost_count,
           TRY_CAST(max(integer_value) FILTER (key = 'costType') AS INT) AS cost_type,
           max(integer_value) FILTER (key = 'payTime') AS pay_time,
           max(text_value) FILTER (key = 'tradeNo') AS trade_no,
           TRY_CAST(max(integer_value) FILTER (key = 'status') AS INT) AS status,
           max(text_value) FILTER (key = 'form') AS form,
           max(text_value) FILTER (key = 'version') AS version
    FROM json_members
    GROUP BY request_id
)
SELECT r.request_id,
       CASE WHEN r.request_id NOT IN (SELECT request_id FROM json_objects) THEN 'bad_json'
            WHEN r.request_id IN (SELECT request_id FROM fields WHERE mistyped) THEN 'bad_type'
            ELSE 'ok' END AS verdict,
       r.doc_id, f.* EXCLUDE (request_id, mistyped)
FROM unique_requests r LEFT JOIN fields f ON f.request_id = r.request_id AND NOT f.mistyped
WHERE r.index_name = 'invoice'
