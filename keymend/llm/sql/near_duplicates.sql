-- Each document's five-word shingles, its links at a similarity of 0.75, and the smallest id that they lead to.
-- uses: lower_case_documents
WITH RECURSIVE
    split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lower_case_documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([words[n:n + 4] FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM split
        WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    links AS (
        SELECT left_id, right_id
        FROM (
            SELECT a.doc_id AS left_id, b.doc_id AS right_id, count(*) AS n_common
            FROM shingles a
            JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
            GROUP BY ALL)
        JOIN sizes l ON l.doc_id = left_id
        JOIN sizes r ON r.doc_id = right_id
        WHERE 100 * n_common >= 75 * (l.n_shingles + r.n_shingles - n_common)),
    reach (doc_id, reached_id) AS (
        SELECT doc_id, doc_id FROM sizes
        UNION
        SELECT doc_id, right_id FROM reach JOIN links ON left_id = reached_id)
SELECT doc_id, n_shingles, (SELECT min(reached_id) FROM reach r WHERE r.doc_id = s.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE left_id = s.doc_id) AS n_links
FROM sizes s
