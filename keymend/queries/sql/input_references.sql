-- Every row's references in the input, and whether each lacks its target.
FROM (
    SELECT 'prop_value', 'actual_type_id', actual_type_id, actual_type_id NOT IN (SELECT id FROM prop_class)
    FROM prop_value
    UNION ALL
    SELECT 'prop_value', 'long_value', long_value, long_value NOT IN (SELECT id FROM prop_string_value)
           AND actual_type_id IN (SELECT id FROM prop_class WHERE java_class_name = 'java.lang.String')
    FROM prop_value
    UNION ALL
    SELECT 'prop_unique_ctx', 'value1_prop_id', value1_prop_id, value1_prop_id NOT IN (SELECT id FROM prop_value)
    FROM prop_unique_ctx
    UNION ALL
    SELECT 'prop_unique_ctx', 'value2_prop_id', value2_prop_id, value2_prop_id NOT IN (SELECT id FROM prop_value)
    FROM prop_unique_ctx
    UNION ALL
    SELECT 'prop_unique_ctx', 'value3_prop_id', value3_prop_id, value3_prop_id NOT IN (SELECT id FROM prop_value)
    FROM prop_unique_ctx
    UNION ALL
    SELECT 'prop_link', 'key_prop_id', key_prop_id, key_prop_id NOT IN (SELECT id FROM prop_value)
    FROM prop_link
    UNION ALL
    SELECT 'prop_link', 'value_prop_id', value_prop_id, value_prop_id NOT IN (SELECT id FROM prop_value)
    FROM prop_link
    UNION ALL
    SELECT 'audit_app', 'app_name_id', app_name_id, app_name_id NOT IN (SELECT id FROM prop_value)
    FROM audit_app
    UNION ALL
    SELECT 'audit_entry', 'audit_app_id', audit_app_id, audit_app_id NOT IN (SELECT id FROM audit_app)
    FROM audit_entry
    UNION ALL
    SELECT 'audit_entry', 'audit_user_id', audit_user_id, audit_user_id NOT IN (SELECT id FROM prop_value)
    FROM audit_entry
) used (table_name, column_name, id, dangles)
