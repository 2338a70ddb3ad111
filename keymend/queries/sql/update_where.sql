-- The strings, with the key lower-cased where there is a checksum.
SELECT * REPLACE (if(updated, lower(string_end_lower), string_end_lower) AS string_end_lower)
FROM (
    SELECT *, coalesce(string_crc >= 0 AND string_end_lower <> lower(string_end_lower), false) AS updated
    FROM prop_string_value)
