-- Classes and strings in one shape.
SELECT 'prop_class' AS table_name, id, java_class_name AS full_text, java_class_name_short AS stored_key,
       java_class_name_crc AS stored_crc, 32 AS key_length
FROM prop_class
UNION ALL
SELECT 'prop_string_value', id, string_value, string_end_lower, string_crc, 16 FROM prop_string_value
