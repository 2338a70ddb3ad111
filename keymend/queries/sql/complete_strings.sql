-- The strings after the complete repair.
-- uses: string_map_all_copies
SELECT * REPLACE (
    if(id IN (SELECT after_id FROM string_map_all_copies), string_end_lower, lower(string_end_lower))
    AS string_end_lower)
FROM prop_string_value
