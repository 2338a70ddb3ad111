-- Row counts and key health per table.
FROM (
    SELECT 'prop_class', (SELECT count(*) FROM prop_class),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM prop_class)),
           (SELECT count(*) FROM (FROM prop_class EXCEPT ALL FROM prop_class WHERE COLUMNS(*) IS NOT NULL)),
           (SELECT count(*) FROM (
               SELECT *, count(*) AS n FROM (SELECT java_class_name FROM prop_class)
               WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL HAVING n > 1))
    UNION ALL
    SELECT 'prop_string_value', (SELECT count(*) FROM prop_string_value),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM prop_string_value)),
           (SELECT count(*) FROM (
               FROM prop_string_value EXCEPT ALL FROM prop_string_value WHERE COLUMNS(*) IS NOT NULL)),
           (SELECT count(*) FROM (
               SELECT *, count(*) AS n FROM (SELECT string_value, string_crc FROM prop_string_value)
               WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL HAVING n > 1))
    UNION ALL
    SELECT 'prop_value', (SELECT count(*) FROM prop_value),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM prop_value)),
           (SELECT count(*) FROM (FROM prop_value EXCEPT ALL FROM prop_value WHERE COLUMNS(*) IS NOT NULL)),
           (SELECT count(*) FROM (
               SELECT *, count(*) AS n FROM (SELECT actual_type_id, long_value FROM prop_value)
               WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL HAVING n > 1))
    UNION ALL
    SELECT 'prop_unique_ctx', (SELECT count(*) FROM prop_unique_ctx),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM prop_unique_ctx)),
           (SELECT count(*) FROM (FROM prop_unique_ctx EXCEPT ALL FROM prop_unique_ctx WHERE COLUMNS(*) IS NOT NULL)),
           (SELECT count(*) FROM (
               SELECT *, count(*) AS n FROM (SELECT value1_prop_id, value2_prop_id, value3_prop_id FROM prop_unique_ctx)
               WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL HAVING n > 1))
    UNION ALL
    SELECT 'prop_link', (SELECT count(*) FROM prop_link),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM prop_link)),
           (SELECT count(*) FROM (FROM prop_link EXCEPT ALL FROM prop_link WHERE COLUMNS(*) IS NOT NULL)),
           NULL
    UNION ALL
    SELECT 'audit_app', (SELECT count(*) FROM audit_app),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM audit_app)),
           (SELECT count(*) FROM (FROM audit_app EXCEPT ALL FROM audit_app WHERE COLUMNS(*) IS NOT NULL)),
           (SELECT count(*) FROM (
               SELECT *, count(*) AS n FROM (SELECT app_name_id FROM audit_app)
               WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL HAVING n > 1))
    UNION ALL
    SELECT 'audit_entry', (SELECT count(*) FROM audit_entry),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM audit_entry)),
           (SELECT count(*) FROM (FROM audit_entry EXCEPT ALL FROM audit_entry WHERE COLUMNS(*) IS NOT NULL)),
           NULL
) health (table_name, n_rows, n_distinct_rows, n_rows_with_null, n_repeated_keys)
