-- The control totals of the plain repair's output, and whether it may be written.
-- uses: unique_violations_by_step, repaired_classes, repaired_strings, repaired_values, repaired_contexts
-- uses: repaired_links, repaired_apps, repaired_entries
SELECT table_name, n_rows, coalesce(id_sum, 0)::DECIMAL(38, 0) AS id_sum, n_mixed_case,
       NOT EXISTS (FROM unique_violations_by_step WHERE stage = 'final') AS written
FROM (
    SELECT 'prop_class', count(*), 0,
           sum(list_sum([id, java_class_name_crc]))
    FROM repaired_classes
    UNION ALL
    SELECT 'prop_string_value', count(*), count(*) FILTER (string_end_lower <> lower(string_end_lower)),
           sum(list_sum([id, string_crc]))
    FROM repaired_strings
    UNION ALL
    SELECT 'prop_value', count(*), 0,
           sum(list_sum([id, actual_type_id, long_value]))
    FROM repaired_values
    UNION ALL
    SELECT 'prop_unique_ctx', count(*), 0,
           sum(list_sum([id, value1_prop_id, value2_prop_id, value3_prop_id, prop1_id]))
    FROM repaired_contexts
    UNION ALL
    SELECT 'prop_link', count(*), 0,
           sum(list_sum([root_prop_id, key_prop_id, value_prop_id]))
    FROM repaired_links
    UNION ALL
    SELECT 'audit_app', count(*), 0,
           sum(list_sum([id, app_name_id, audit_model_id, disabled_paths_id]))
    FROM repaired_apps
    UNION ALL
    SELECT 'audit_entry', count(*), 0,
           sum(list_sum([id, audit_app_id, audit_user_id, audit_values_id]))
    FROM repaired_entries
) totals (table_name, n_rows, n_mixed_case, id_sum)
