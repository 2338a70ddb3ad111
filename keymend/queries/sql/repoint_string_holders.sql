-- The values, with every string id resolved to the original string, and the older value that each then equals.
-- uses: string_map_all_copies, string_classes
WITH repointed AS (
    SELECT v.* REPLACE (coalesce(s.before_id, v.long_value) AS long_value)
    FROM (SELECT *, persisted_type = 3 OR actual_type_id IN (FROM string_classes) AS holds_string FROM prop_value) v
    LEFT JOIN string_map_all_copies s ON s.after_id = CASE WHEN v.holds_string THEN v.long_value END)
SELECT * EXCLUDE (holds_string),
       CASE WHEN actual_type_id IS NOT NULL AND long_value IS NOT NULL
            THEN nullif(min(id) OVER (PARTITION BY actual_type_id, long_value), id) END AS merges_into
FROM repointed
