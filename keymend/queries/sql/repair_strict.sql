-- What each guard finds at each of its steps, and where the repair therefore stops.
-- uses: unique_violations_by_step, value_merge_map, repoint_string_values, repaired_contexts
WITH
    components AS (
        SELECT c.prop1_id, unnest([10, 11, 12]) AS step_no,
               unnest([c.value1_prop_id, c.value2_prop_id, c.value3_prop_id]) AS old_id,
               unnest([r.value1_prop_id, r.value2_prop_id, r.value3_prop_id]) AS new_id
        FROM prop_unique_ctx c
        JOIN repaired_contexts r USING (id)),
    offenders (guard, step_no) AS (
        SELECT 'unique_key',
               CASE stage WHEN 'input' THEN 0 WHEN 'repointed' THEN 4 WHEN 'moved' THEN 7 WHEN 'component_1' THEN 10
                          WHEN 'component_2' THEN 11 ELSE if(table_name = 'prop_unique_ctx', 12, NULL) END
        FROM unique_violations_by_step
        UNION ALL
        SELECT 'several_matches', 5
        FROM value_merge_map m
        JOIN repoint_string_values o ON o.actual_type_id = m.before_type_id AND o.long_value = m.long_value
        GROUP BY m.after_id
        HAVING count(*) > 1
        UNION ALL
        SELECT 'several_matches', 15
        FROM audit_app a
        JOIN value_merge_map m ON m.after_id = a.app_name_id
        JOIN audit_app o ON o.app_name_id = m.before_id
        GROUP BY a.id
        HAVING count(*) > 1
        UNION ALL
        SELECT 'shared_bundle', step_no
        FROM components
        QUALIFY old_id <> new_id AND count(prop1_id) OVER (PARTITION BY step_no, old_id, prop1_id) > 1),
    counts AS (
        SELECT guard, step_no, count(o.guard) AS n
        FROM (
            SELECT 'unique_key', unnest([0, 4, 7, 10, 11, 12])
            UNION ALL SELECT 'several_matches', unnest([5, 15])
            UNION ALL SELECT 'shared_bundle', unnest([10, 11, 12])
        ) steps (guard, step_no)
        LEFT JOIN offenders o USING (guard, step_no)
        GROUP BY ALL)
SELECT *, n > 0 AND step_no = min(step_no) FILTER (n > 0) OVER () AS stops, max(n) OVER () = 0 AS written FROM counts
