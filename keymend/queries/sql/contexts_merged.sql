-- The lowest context of each fully repointed triple, and all those with a null component.
-- uses: value_map_all_copies
SELECT *, count(*) OVER same - 1 AS n_merged
FROM (
    SELECT c.id, c.version, coalesce(m1.before_id, c.value1_prop_id) AS value1_prop_id,
           coalesce(m2.before_id, c.value2_prop_id) AS value2_prop_id,
           coalesce(m3.before_id, c.value3_prop_id) AS value3_prop_id, c.prop1_id
    FROM prop_unique_ctx c
    LEFT JOIN value_map_all_copies m1 ON m1.after_id = c.value1_prop_id
    LEFT JOIN value_map_all_copies m2 ON m2.after_id = c.value2_prop_id
    LEFT JOIN value_map_all_copies m3 ON m3.after_id = c.value3_prop_id)
WINDOW same AS (
    PARTITION BY value1_prop_id, value2_prop_id, value3_prop_id,
                 CASE WHEN value1_prop_id IS NULL OR value2_prop_id IS NULL OR value3_prop_id IS NULL THEN id END)
QUALIFY id = min(id) OVER same
