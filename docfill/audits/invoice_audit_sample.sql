SELECT doc_id, form, status, cost_count,
       row_number() OVER (PARTITION BY form, status ORDER BY sha256(doc_id)) AS draw_no,
       count(*) OVER (PARTITION BY form, status) AS group_size
FROM invoice
QUALIFY draw_no <= (group_size + 99) // 100
