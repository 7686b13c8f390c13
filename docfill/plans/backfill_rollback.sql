SELECT changed.doc_id, s.* EXCLUDE (doc_id),
       CASE WHEN s.doc_id IS NULL THEN 'delete' ELSE 'restore' END AS undo_action
FROM (SELECT * FROM fee_documents EXCEPT SELECT * FROM invoice) changed
LEFT JOIN invoice s ON s.doc_id = changed.doc_id
