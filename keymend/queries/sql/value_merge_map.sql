-- Each value of a copied class with the lowest equal value of the original class.
-- uses: copy_class_values, repoint_string_values
SELECT c.id AS after_id, min(o.id) AS before_id, c.actual_type_id, c.before_type_id, c.long_value
FROM copy_class_values c
JOIN repoint_string_values o ON o.actual_type_id = c.before_type_id AND o.long_value = c.long_value
GROUP BY ALL
