-- What the complete repair does to each table.
-- uses: complete_classes, complete_strings, complete_values, complete_contexts, complete_links, complete_apps
-- uses: complete_entries, complete_totals
SELECT table_name, n_in, n_rows AS n_out, n_updated, id_sum
FROM (
    SELECT 'prop_class', (SELECT count(*) FROM prop_class), count(*)
    FROM (FROM complete_classes EXCEPT FROM prop_class)
    UNION ALL
    SELECT 'prop_string_value', (SELECT count(*) FROM prop_string_value), count(*)
    FROM (FROM complete_strings EXCEPT FROM prop_string_value)
    UNION ALL
    SELECT 'prop_value', (SELECT count(*) FROM prop_value), count(*)
    FROM (FROM complete_values EXCEPT FROM prop_value)
    UNION ALL
    SELECT 'prop_unique_ctx', (SELECT count(*) FROM prop_unique_ctx), count(*)
    FROM (FROM complete_contexts EXCEPT FROM prop_unique_ctx)
    UNION ALL
    SELECT 'prop_link', (SELECT count(*) FROM prop_link), count(*)
    FROM complete_links WHERE updated
    UNION ALL
    SELECT 'audit_app', (SELECT count(*) FROM audit_app), count(*)
    FROM (FROM complete_apps EXCEPT FROM audit_app)
    UNION ALL
    SELECT 'audit_entry', (SELECT count(*) FROM audit_entry), count(*)
    FROM complete_entries WHERE updated
) counts (table_name, n_in, n_updated)
JOIN complete_totals USING (table_name)
