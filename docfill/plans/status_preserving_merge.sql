SELECT f.*, CASE WHEN s.doc_id IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome
FROM fresh_documents f LEFT JOIN invoice s ON s.doc_id = f.doc_id
WHERE s.doc_id IS NULL OR s.status = 0
UNION ALL
SELECT s.*, CASE WHEN f.doc_id IS NULL THEN 'untouched' ELSE 'protected' END
FROM invoice s LEFT JOIN fresh_documents f ON s.doc_id = f.doc_id
WHERE f.doc_id IS NULL OR s.status IS DISTINCT FROM 0
