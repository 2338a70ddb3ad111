-- The strings, with the key lower-cased where the text surely has no copy.
-- uses: string_copy_map
SELECT * REPLACE (
    if(string_value NOT IN (SELECT string_value FROM string_copy_map), lower(string_end_lower), string_end_lower)
    AS string_end_lower)
FROM prop_string_value
