-- The null-free keys that several rows hold, at each stage.
-- uses: repoint_string_values, moved_values, repaired_values, contexts_after_component_1
-- uses: contexts_after_component_2, repaired_contexts
SELECT table_name, stage, min(id) AS first_id, max(id) AS last_id, key1, key2, key3, count(*) AS n_rows
FROM (
    SELECT 'prop_value', 'input', id, actual_type_id, long_value, NULL FROM prop_value
    UNION ALL
    SELECT 'prop_value', 'repointed', id, actual_type_id, long_value, NULL FROM repoint_string_values
    UNION ALL
    SELECT 'prop_value', 'moved', id, actual_type_id, long_value, NULL FROM moved_values
    UNION ALL
    SELECT 'prop_value', 'final', id, actual_type_id, long_value, NULL FROM repaired_values
    UNION ALL
    SELECT 'prop_unique_ctx', 'input', id, value1_prop_id, value2_prop_id, value3_prop_id
    FROM prop_unique_ctx
    UNION ALL
    SELECT 'prop_unique_ctx', 'component_1', id, value1_prop_id, value2_prop_id, value3_prop_id
    FROM contexts_after_component_1
    UNION ALL
    SELECT 'prop_unique_ctx', 'component_2', id, value1_prop_id, value2_prop_id, value3_prop_id
    FROM contexts_after_component_2
    UNION ALL
    SELECT 'prop_unique_ctx', 'final', id, value1_prop_id, value2_prop_id, value3_prop_id
    FROM repaired_contexts
) stages (table_name, stage, id, key1, key2, key3)
WHERE key1 IS NOT NULL AND key2 IS NOT NULL AND (key3 IS NOT NULL OR table_name = 'prop_value')
GROUP BY ALL
HAVING count(*) > 1
