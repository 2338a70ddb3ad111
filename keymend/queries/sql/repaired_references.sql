-- Every row's references after the plain repair, and whether each lacks its target.
-- uses: repaired_classes, repaired_values, repaired_strings, repaired_contexts, repaired_links, repaired_apps
-- uses: repaired_entries
FROM (
    SELECT 'prop_value', 'actual_type_id', actual_type_id, actual_type_id NOT IN (SELECT id FROM repaired_classes)
    FROM repaired_values
    UNION ALL
    SELECT 'prop_value', 'long_value', long_value, long_value NOT IN (SELECT id FROM repaired_strings)
           AND actual_type_id IN (SELECT id FROM repaired_classes WHERE java_class_name = 'java.lang.String')
    FROM repaired_values
    UNION ALL
    SELECT 'prop_unique_ctx', 'value1_prop_id', value1_prop_id, value1_prop_id NOT IN (SELECT id FROM repaired_values)
    FROM repaired_contexts
    UNION ALL
    SELECT 'prop_unique_ctx', 'value2_prop_id', value2_prop_id, value2_prop_id NOT IN (SELECT id FROM repaired_values)
    FROM repaired_contexts
    UNION ALL
    SELECT 'prop_unique_ctx', 'value3_prop_id', value3_prop_id, value3_prop_id NOT IN (SELECT id FROM repaired_values)
    FROM repaired_contexts
    UNION ALL
    SELECT 'prop_link', 'key_prop_id', key_prop_id, key_prop_id NOT IN (SELECT id FROM repaired_values)
    FROM repaired_links
    UNION ALL
    SELECT 'prop_link', 'value_prop_id', value_prop_id, value_prop_id NOT IN (SELECT id FROM repaired_values)
    FROM repaired_links
    UNION ALL
    SELECT 'audit_app', 'app_name_id', app_name_id, app_name_id NOT IN (SELECT id FROM repaired_values)
    FROM repaired_apps
    UNION ALL
    SELECT 'audit_entry', 'audit_app_id', audit_app_id, audit_app_id NOT IN (SELECT id FROM repaired_apps)
    FROM repaired_entries
    UNION ALL
    SELECT 'audit_entry', 'audit_user_id', audit_user_id, audit_user_id NOT IN (SELECT id FROM repaired_values)
    FROM repaired_entries
) used (table_name, column_name, id, dangles)
