-- The lower-cased keys and checksums that different texts share.
SELECT lower(string_end_lower) AS lookup_key, string_crc, count(*) AS n_rows, count(DISTINCT string_value) AS n_texts,
       min(id) AS first_id, max(id) AS last_id
FROM prop_string_value
WHERE string_value IS NOT NULL AND string_end_lower IS NOT NULL AND string_crc IS NOT NULL
GROUP BY ALL
HAVING n_texts > 1
