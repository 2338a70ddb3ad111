-- The six checks, on the input and on the plain repair's output.
-- uses: class_copy_map, value_merge_map, app_copy_map, unique_violations_by_step, input_references
-- uses: repaired_references, repaired_classes, repaired_links, repaired_contexts, repaired_entries
WITH
    copies AS (SELECT after_id FROM value_merge_map),
    findings (check_name, is_after) AS (
        SELECT 'repeated_classes', is_after
        FROM (SELECT *, false AS is_after FROM prop_class UNION ALL SELECT *, true FROM repaired_classes)
        GROUP BY is_after, java_class_name
        HAVING count(java_class_name) > 1
        UNION ALL
        SELECT 'stale_links', is_after
        FROM (SELECT *, false AS is_after FROM prop_link UNION ALL SELECT *, true FROM repaired_links)
        WHERE key_prop_id IN (FROM copies) OR value_prop_id IN (FROM copies)
        UNION ALL
        SELECT 'stale_contexts', is_after
        FROM (SELECT *, false AS is_after FROM prop_unique_ctx UNION ALL SELECT *, true FROM repaired_contexts)
        WHERE value1_prop_id IN (FROM copies) OR value2_prop_id IN (FROM copies) OR value3_prop_id IN (FROM copies)
        UNION ALL
        SELECT 'stale_entries', is_after
        FROM (SELECT *, false AS is_after FROM audit_entry UNION ALL SELECT *, true FROM repaired_entries)
        WHERE audit_user_id IN (FROM copies) OR audit_app_id IN (SELECT after_id FROM app_copy_map)
        UNION ALL
        SELECT 'unique_violations', stage = 'final' FROM unique_violations_by_step WHERE stage IN ('input', 'final')
        UNION ALL
        SELECT 'dangling_references', false FROM input_references WHERE dangles
        UNION ALL
        SELECT 'dangling_references', true FROM repaired_references WHERE dangles)
SELECT check_name, count(*) FILTER (NOT is_after) AS n_before, count(*) FILTER (is_after) AS n_after,
       n_after <= if(check_name = 'dangling_references', n_before, 0) AS passed
FROM unnest([
    'repeated_classes', 'stale_links', 'stale_contexts', 'stale_entries', 'unique_violations', 'dangling_references'
]) checks (check_name)
LEFT JOIN findings USING (check_name)
GROUP BY check_name
