-- The strings that are stored more than once.
SELECT string_value, string_crc, min(id) AS before_id, max(id) AS after_id, count(*) AS n_rows,
       count(*) FILTER (string_end_lower <> lower(string_end_lower)) AS n_mixed
FROM prop_string_value
GROUP BY ALL
HAVING n_rows > 1
