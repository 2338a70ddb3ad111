-- Every value with its class, and its string if it has one, resolved to the original.
-- uses: class_originals, string_map_all_copies
SELECT v.id, coalesce(c.original_id, v.actual_type_id) AS actual_type_id, v.persisted_type,
       coalesce(s.before_id, v.long_value) AS long_value
FROM prop_value v
LEFT JOIN class_originals c ON c.id = v.actual_type_id
LEFT JOIN string_map_all_copies s ON s.after_id = CASE WHEN c.java_class_name = 'java.lang.String' THEN v.long_value END
