WITH alike AS (
    SELECT f.*, s.status AS stored_status, s.pay_time AS stored_time,
           (s.pay_time::HUGEINT - (s.pay_time % 1000 + 1000) % 1000 - f.pay_time) // 1000 AS shift
    FROM fee_documents f
    JOIN invoice s
        ON s.user_id IS NOT DISTINCT FROM f.user_id AND s.cost_count = f.cost_count
       AND s.cost_type = f.cost_type AND s.form = f.form
    WHERE coalesce(f.trade_no, '') = '' AND coalesce(s.trade_no, '') = ''
      AND s.doc_id NOT IN (SELECT doc_id FROM fee_documents WHERE coalesce(trade_no, '') = '')
      AND f.doc_id NOT IN (SELECT doc_id FROM invoice)
)
SELECT doc_id, user_id, cost_count, cost_type, pay_time, count(*) AS stored_copies,
       count(*) FILTER (stored_status IN (1, 2, 9)) AS handled_copies,
       CASE WHEN bool_or(shift = 0) THEN 'exact' ELSE 'shifted' END AS "match"
FROM alike
WHERE stored_time = pay_time
   OR (stored_time <> 0 AND pay_time <> 0 AND shift % 3600 = 0 AND abs(shift) <= 26 * 3600)
GROUP BY ALL
