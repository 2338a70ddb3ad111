-- Where each document names one of the four license families word for word.
-- uses: lower_case_documents
WITH
    split AS (
        SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM lower_case_documents),
    places AS (
        SELECT doc_id, place,
               CASE word || ' ' || lead(word) OVER onward
                   WHEN 'apache license' THEN 'apache'
                   WHEN 'cc by' THEN 'cc-by'
                   WHEN 'mit license' THEN 'mit'
                   WHEN 'gnu general' THEN
                       if(lead(word, 2) OVER onward = 'public' AND lead(word, 3) OVER onward = 'license', 'gpl', NULL)
               END AS label
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
        WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY label IS NOT NULL)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM split)
LEFT JOIN places USING (doc_id)
GROUP BY ALL
