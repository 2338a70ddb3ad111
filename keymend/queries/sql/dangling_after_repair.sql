-- Dangling and null references before and after the plain repair.
-- uses: reference_list, input_references, repaired_references
SELECT table_name, column_name,
       count(*) FILTER (dangles AND state = 'before') AS n_dangling_before,
       count(*) FILTER (dangles AND state = 'after') AS n_dangling_after,
       count(*) FILTER (dangles AND state = 'after' AND existed) AS n_target_deleted,
       count(*) FILTER (id IS NULL AND state = 'after')
           - count(*) FILTER (id IS NULL AND state = 'before') AS n_set_null
FROM reference_list
LEFT JOIN (SELECT *, 'before' AS state FROM input_references UNION ALL SELECT *, 'after' FROM repaired_references)
USING (table_name, column_name)
LEFT JOIN (
    SELECT 'prop_class' AS target, id, true AS existed FROM prop_class
    UNION ALL SELECT 'prop_string_value', id, true FROM prop_string_value
    UNION ALL SELECT 'prop_value', id, true FROM prop_value
    UNION ALL SELECT 'audit_app', id, true FROM audit_app
) USING (target, id)
GROUP BY ALL
