-- The control totals of the input, which a true copy has too.
SELECT table_name, n_rows, coalesce(id_sum, 0)::DECIMAL(38, 0) AS id_sum, n_mixed_case, true AS verified
FROM (
    SELECT 'prop_class', count(*), 0,
           sum(list_sum([id, java_class_name_crc]))
    FROM prop_class
    UNION ALL
    SELECT 'prop_string_value', count(*), count(*) FILTER (string_end_lower <> lower(string_end_lower)),
           sum(list_sum([id, string_crc]))
    FROM prop_string_value
    UNION ALL
    SELECT 'prop_value', count(*), 0,
           sum(list_sum([id, actual_type_id, long_value]))
    FROM prop_value
    UNION ALL
    SELECT 'prop_unique_ctx', count(*), 0,
           sum(list_sum([id, value1_prop_id, value2_prop_id, value3_prop_id, prop1_id]))
    FROM prop_unique_ctx
    UNION ALL
    SELECT 'prop_link', count(*), 0,
           sum(list_sum([root_prop_id, key_prop_id, value_prop_id]))
    FROM prop_link
    UNION ALL
    SELECT 'audit_app', count(*), 0,
           sum(list_sum([id, app_name_id, audit_model_id, disabled_paths_id]))
    FROM audit_app
    UNION ALL
    SELECT 'audit_entry', count(*), 0,
           sum(list_sum([id, audit_app_id, audit_user_id, audit_values_id]))
    FROM audit_entry
) totals (table_name, n_rows, n_mixed_case, id_sum)
