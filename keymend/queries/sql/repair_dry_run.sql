-- The rows that each step touches.
-- uses: class_copy_map, string_copy_map, repair_change_log, repoint_string_values, value_merge_map, value_moves
-- uses: context_component_map, context_collisions, link_changes, app_copy_map, entry_changes, repaired_classes
-- uses: repaired_apps, repaired_values
SELECT 1 AS step_no, 'create' AS action, count(*) AS n_rows FROM class_copy_map
UNION ALL SELECT 2, 'create', count(*) FROM string_copy_map
UNION ALL SELECT 3, 'update', count(*) FROM repair_change_log WHERE column_name = 'string_end_lower'
UNION ALL SELECT 4, 'update', count(*) FROM repoint_string_values WHERE changed
UNION ALL SELECT 5, 'create', count(*) FROM value_merge_map
UNION ALL SELECT 6, 'create', count(*) FROM value_moves
UNION ALL SELECT 7, 'update', count(*) FROM repair_change_log WHERE column_name = 'actual_type_id'
UNION ALL SELECT 8, 'create', count(*) FROM context_component_map
UNION ALL SELECT 9, 'create', count(*) FROM context_collisions
UNION ALL SELECT 10, 'update', count(*) FROM repair_change_log WHERE column_name = 'value1_prop_id'
UNION ALL SELECT 11, 'update', count(*) FROM repair_change_log WHERE column_name = 'value2_prop_id'
UNION ALL SELECT 12, 'update', count(*) FROM repair_change_log WHERE column_name = 'value3_prop_id'
UNION ALL SELECT 13, 'update', count(*) FROM link_changes WHERE new_key <> key_prop_id
UNION ALL SELECT 14, 'update', count(*) FROM link_changes WHERE new_value <> value_prop_id
UNION ALL SELECT 15, 'create', count(*) FROM app_copy_map
UNION ALL SELECT 16, 'update', count(*) FROM entry_changes WHERE new_app IS DISTINCT FROM audit_app_id
UNION ALL SELECT 17, 'update', count(*) FROM entry_changes WHERE new_user <> audit_user_id
UNION ALL SELECT 18, 'delete', count(*) FROM prop_class ANTI JOIN repaired_classes USING (id)
UNION ALL SELECT 19, 'delete', count(*) FROM audit_app ANTI JOIN repaired_apps USING (id)
UNION ALL SELECT 20, 'delete', count(*) FROM prop_value ANTI JOIN repaired_values USING (id)
