-- Values of the newest string class switch from a copied string to its original.
-- uses: string_classes, string_copy_map
SELECT v.id, v.actual_type_id, v.persisted_type,
       coalesce(s.before_id, v.long_value) AS long_value, s.before_id IS NOT NULL AS changed
FROM (SELECT *, actual_type_id = (SELECT max(id) FROM string_classes) AS in_scope FROM prop_value) v
LEFT JOIN string_copy_map s ON s.after_id = CASE WHEN v.in_scope THEN v.long_value END
