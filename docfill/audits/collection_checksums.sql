SELECT md5(doc_id)[:2] AS bucket_id, count(*) AS documents,
       bit_xor(('0x' || md5(canonical)[:15])::BIGINT) AS checksum
FROM (
    SELECT doc_id,
           array_to_string([coalesce(strlen(cell) || ':' || cell, '-') FOR cell IN
                            [doc_id, application_id, user_id, cost_count::VARCHAR, cost_type::VARCHAR,
                             pay_time::VARCHAR, trade_no, status::VARCHAR, form, version]], '|') AS canonical
    FROM invoice
)
GROUP BY bucket_id
