-- The values of copied classes whose key in the original class surely differs from every value's key.
-- uses: copy_class_values, value_merge_map, repoint_string_values
SELECT *
FROM copy_class_values c
WHERE id NOT IN (SELECT after_id FROM value_merge_map)
  AND NOT EXISTS (
      FROM (FROM repoint_string_values WHERE actual_type_id IS NULL OR long_value IS NULL) o
      WHERE coalesce(o.actual_type_id = c.before_type_id, true) AND coalesce(o.long_value = c.long_value, true))
  AND NOT (long_value IS NULL AND EXISTS (FROM prop_value o WHERE o.actual_type_id = c.before_type_id))
