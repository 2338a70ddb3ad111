-- Each copied string with the repaired values that still use it.
-- uses: string_copy_map, repaired_values, string_classes
SELECT s.after_id AS id, s.before_id, count(v.id) AS n_uses, count(v.id) = 0 AS deleted
FROM string_copy_map s
LEFT JOIN (FROM repaired_values WHERE persisted_type = 3 OR actual_type_id IN (FROM string_classes)) v
  ON v.long_value = s.after_id
GROUP BY s.after_id, s.before_id
