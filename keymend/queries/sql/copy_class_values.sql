-- The values of copied classes, each with its original class.
-- uses: repoint_string_values, class_copy_map
SELECT v.id, v.actual_type_id, c.before_id AS before_type_id, v.long_value
FROM repoint_string_values v
JOIN class_copy_map c ON c.after_id = v.actual_type_id
