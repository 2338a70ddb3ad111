-- The label of each copied document with the label of its original.
SELECT l.doc_id AS after_id, d.oldest AS original_doc_id, o.doc_id AS before_id
FROM labels l
JOIN (SELECT min(doc_id) AS oldest, max(doc_id) AS newest FROM documents GROUP BY text HAVING count(text) > 1) d
  ON d.newest = l.doc_id
LEFT JOIN labels o ON o.doc_id = d.oldest
