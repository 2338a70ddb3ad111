-- The count of each hazard.
-- uses: class_copy_map, string_map_all_copies, string_copy_map, copy_class_values, value_merge_map, value_moves
-- uses: context_collisions, context_collisions_partial, context_component_map, app_copy_map, entry_changes
SELECT 'middle_class' AS hazard, count(*) AS n
FROM prop_class JOIN class_copy_map USING (java_class_name) WHERE id NOT IN (before_id, after_id)
UNION ALL SELECT 'middle_string', count(*) FROM string_map_all_copies WHERE NOT is_newest
UNION ALL SELECT 'null_text_pair', count(*) FROM string_copy_map WHERE string_value IS NULL
UNION ALL SELECT 'stranded_value', count(*) FROM copy_class_values
          WHERE id NOT IN (SELECT after_id FROM value_merge_map) AND id NOT IN (SELECT id FROM value_moves)
UNION ALL SELECT 'colliding_context', count(DISTINCT after_id) FROM context_collisions
UNION ALL SELECT 'partial_collision', count(*) FROM context_collisions_partial WHERE n_mapped < 3
UNION ALL SELECT 'context_without_bundle', count(*) FROM context_component_map
          WHERE prop1_id IS NULL AND coalesce(value1_before, value2_before, value3_before) IS NOT NULL
UNION ALL SELECT 'shared_bundle', count(*) FROM (
          FROM context_component_map
          WHERE prop1_id IS NOT NULL
          QUALIFY count(value1_before) OVER (PARTITION BY prop1_id, value1_after) > 1
               OR count(value2_before) OVER (PARTITION BY prop1_id, value2_after) > 1
               OR count(value3_before) OVER (PARTITION BY prop1_id, value3_after) > 1)
UNION ALL SELECT 'unpaired_app', count(*) FROM app_copy_map WHERE before_id IS NULL
UNION ALL SELECT 'orphaned_entry', count(*) FROM entry_changes WHERE copied_app AND new_app IS NULL
UNION ALL SELECT 'ambiguous_app_name', count(app_name_id)
          FROM (SELECT app_name_id FROM audit_app GROUP BY ALL HAVING count(*) > 1)
