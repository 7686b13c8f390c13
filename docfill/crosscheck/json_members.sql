-- The last value of every top-level key of those bodies, as text and as an integer if it is one.
SELECT request_id, index_name, doc_id, m.key,
       CASE WHEN m.type = 'VARCHAR' THEN 'string'
            WHEN m.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(m.type)
            ELSE 'number' END AS kind,
       CASE WHEN m.type = 'VARCHAR' THEN m.value ->> '$' END AS text_value,
       CASE WHEN m.type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(m.value::VARCHAR AS BIGINT) END AS integer_value
FROM json_objects, json_each(CASE WHEN json_valid(body) THEN body END) m
QUALIFY row_number() OVER (PARTITION BY request_id, m.key ORDER BY m.id DESC) = 1
