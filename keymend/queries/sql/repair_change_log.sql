-- The deleted rows and the changed columns of the keyed tables.
-- uses: repaired_classes, repaired_values, repaired_apps, repaired_strings, repaired_contexts
SELECT 'prop_class' AS table_name, id, NULL::VARCHAR AS column_name, 'removed' AS kind,
       NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value
FROM prop_class ANTI JOIN repaired_classes USING (id)
UNION ALL
SELECT 'prop_value', id, NULL, 'removed', NULL, NULL FROM prop_value ANTI JOIN repaired_values USING (id)
UNION ALL
SELECT 'audit_app', id, NULL, 'removed', NULL, NULL FROM audit_app ANTI JOIN repaired_apps USING (id)
UNION ALL
SELECT 'prop_string_value', id, 'string_end_lower', 'changed', o.string_end_lower::VARCHAR, n.string_end_lower::VARCHAR
FROM prop_string_value o JOIN repaired_strings n USING (id)
WHERE o.string_end_lower IS DISTINCT FROM n.string_end_lower
UNION ALL
SELECT 'prop_value', id, 'actual_type_id', 'changed', o.actual_type_id::VARCHAR, n.actual_type_id::VARCHAR
FROM prop_value o JOIN repaired_values n USING (id)
WHERE o.actual_type_id IS DISTINCT FROM n.actual_type_id
UNION ALL
SELECT 'prop_value', id, 'long_value', 'changed', o.long_value::VARCHAR, n.long_value::VARCHAR
FROM prop_value o JOIN repaired_values n USING (id)
WHERE o.long_value IS DISTINCT FROM n.long_value
UNION ALL
SELECT 'prop_unique_ctx', id, 'value1_prop_id', 'changed', o.value1_prop_id::VARCHAR, n.value1_prop_id::VARCHAR
FROM prop_unique_ctx o JOIN repaired_contexts n USING (id)
WHERE o.value1_prop_id IS DISTINCT FROM n.value1_prop_id
UNION ALL
SELECT 'prop_unique_ctx', id, 'value2_prop_id', 'changed', o.value2_prop_id::VARCHAR, n.value2_prop_id::VARCHAR
FROM prop_unique_ctx o JOIN repaired_contexts n USING (id)
WHERE o.value2_prop_id IS DISTINCT FROM n.value2_prop_id
UNION ALL
SELECT 'prop_unique_ctx', id, 'value3_prop_id', 'changed', o.value3_prop_id::VARCHAR, n.value3_prop_id::VARCHAR
FROM prop_unique_ctx o JOIN repaired_contexts n USING (id)
WHERE o.value3_prop_id IS DISTINCT FROM n.value3_prop_id
