-- Each kept reference's meaning before the plain repair against its meaning afterwards.
-- uses: reference_list, repaired_contexts, link_changes, repaired_apps, entry_changes, input_meanings
-- uses: repaired_meanings
SELECT table_name, column_name, count(old_id) AS n_refs,
       count(old_id) FILTER (o.content IS NULL) AS n_unresolved,
       count(o.content) FILTER (n.content IS NULL) AS n_lost,
       count(*) FILTER (o.content = n.content AND o.class_name = n.class_name) AS n_same,
       n_refs - n_unresolved - n_lost - n_same AS n_changed
FROM reference_list
LEFT JOIN (
    SELECT 'value1_prop_id', c.value1_prop_id, r.value1_prop_id
    FROM prop_unique_ctx c JOIN repaired_contexts r USING (id)
    UNION ALL
    SELECT 'value2_prop_id', c.value2_prop_id, r.value2_prop_id
    FROM prop_unique_ctx c JOIN repaired_contexts r USING (id)
    UNION ALL
    SELECT 'value3_prop_id', c.value3_prop_id, r.value3_prop_id
    FROM prop_unique_ctx c JOIN repaired_contexts r USING (id)
    UNION ALL
    SELECT 'key_prop_id', key_prop_id, new_key FROM link_changes
    UNION ALL
    SELECT 'value_prop_id', value_prop_id, new_value FROM link_changes
    UNION ALL
    SELECT 'app_name_id', a.app_name_id, r.app_name_id FROM audit_app a JOIN repaired_apps r USING (id)
    UNION ALL
    SELECT 'audit_user_id', audit_user_id, new_user FROM entry_changes
) kept (column_name, old_id, new_id) USING (column_name)
LEFT JOIN input_meanings o ON o.id = old_id
LEFT JOIN repaired_meanings n ON n.id = new_id
WHERE target = 'prop_value'
GROUP BY table_name, column_name
