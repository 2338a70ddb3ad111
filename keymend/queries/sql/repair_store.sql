-- What the plain repair does to each table, and whether its output may be written.
-- uses: repaired_classes, repaired_strings, repaired_values, repaired_contexts, repaired_links, link_changes
-- uses: repaired_apps, repaired_entries, entry_changes, unique_violations_by_step
SELECT table_name, n_in, n_out, n_updated, n_in - n_out AS n_deleted, coalesce(n, 0) AS n_violations,
       count(n) OVER () = 0 AS written
FROM (
    SELECT 'prop_class', (SELECT count(*) FROM prop_class), (SELECT count(*) FROM repaired_classes),
           (SELECT count(*) FROM (FROM repaired_classes EXCEPT FROM prop_class))
    UNION ALL
    SELECT 'prop_string_value', (SELECT count(*) FROM prop_string_value), (SELECT count(*) FROM repaired_strings),
           (SELECT count(*) FROM (FROM repaired_strings EXCEPT FROM prop_string_value))
    UNION ALL
    SELECT 'prop_value', (SELECT count(*) FROM prop_value), (SELECT count(*) FROM repaired_values),
           (SELECT count(*) FROM (FROM repaired_values EXCEPT FROM prop_value))
    UNION ALL
    SELECT 'prop_unique_ctx', (SELECT count(*) FROM prop_unique_ctx), (SELECT count(*) FROM repaired_contexts),
           (SELECT count(*) FROM (FROM repaired_contexts EXCEPT FROM prop_unique_ctx))
    UNION ALL
    SELECT 'prop_link', (SELECT count(*) FROM prop_link), (SELECT count(*) FROM repaired_links),
           (SELECT count(*) FROM link_changes WHERE new_key <> key_prop_id OR new_value <> value_prop_id)
    UNION ALL
    SELECT 'audit_app', (SELECT count(*) FROM audit_app), (SELECT count(*) FROM repaired_apps),
           (SELECT count(*) FROM (FROM repaired_apps EXCEPT FROM audit_app))
    UNION ALL
    SELECT 'audit_entry', (SELECT count(*) FROM audit_entry), (SELECT count(*) FROM repaired_entries),
           (SELECT count(*) FROM entry_changes WHERE copied_app OR copied_user)
) counts (table_name, n_in, n_out, n_updated)
LEFT JOIN (SELECT table_name, count(*) AS n FROM unique_violations_by_step WHERE stage = 'final' GROUP BY ALL)
USING (table_name)
