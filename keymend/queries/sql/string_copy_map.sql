-- The lowest and the highest id of each repeated text and checksum, nulls being equal.
SELECT string_value, string_crc, min(id) AS before_id, max(id) AS after_id
FROM prop_string_value
GROUP BY ALL
HAVING count(*) > 1
