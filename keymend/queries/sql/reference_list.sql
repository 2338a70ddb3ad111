-- The store's ten references.
FROM (VALUES
    ('prop_value', 'actual_type_id', 'prop_class'),
    ('prop_value', 'long_value', 'prop_string_value'),
    ('prop_unique_ctx', 'value1_prop_id', 'prop_value'),
    ('prop_unique_ctx', 'value2_prop_id', 'prop_value'),
    ('prop_unique_ctx', 'value3_prop_id', 'prop_value'),
    ('prop_link', 'key_prop_id', 'prop_value'),
    ('prop_link', 'value_prop_id', 'prop_value'),
    ('audit_app', 'app_name_id', 'prop_value'),
    ('audit_entry', 'audit_app_id', 'audit_app'),
    ('audit_entry', 'audit_user_id', 'prop_value')
) listed (table_name, column_name, target)
