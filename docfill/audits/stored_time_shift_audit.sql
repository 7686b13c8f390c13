SELECT doc_id, form, stored_time, source_time, (shift // 3600000)::INT AS shift_hours
FROM (
    SELECT doc_id, form, s.pay_time AS stored_time, f.pay_time AS source_time,
           s.pay_time::HUGEINT - (s.pay_time % 1000 + 1000) % 1000 - f.pay_time AS shift
    FROM fresh_documents f JOIN invoice s USING (doc_id, form)
    WHERE s.pay_time <> 0 AND f.pay_time <> 0
)
WHERE shift % 3600000 = 0 AND abs(shift) BETWEEN 3600000 AND 26 * 3600000
