-- The texts that are stored with both a lower-case and a mixed-case key.
-- uses: dictionary_rows
SELECT table_name, min(id) AS first_id, full_text, count(*) AS n_rows,
       count(*) FILTER (stored_key = lower(stored_key)) AS n_lower,
       count(*) FILTER (stored_key <> lower(stored_key)) AS n_mixed
FROM dictionary_rows
WHERE full_text IS NOT NULL
GROUP BY ALL
HAVING n_lower > 0 AND n_mixed > 0
