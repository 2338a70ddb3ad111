-- The things that several repaired values stand for.
-- uses: repaired_values
SELECT min(v.id) AS first_id, max(v.id) AS last_id, c.java_class_name,
       if(c.java_class_name = 'java.lang.String', s.string_value, v.long_value::VARCHAR) AS content,
       count(*) AS n_values
FROM repaired_values v
JOIN prop_class c ON c.id = v.actual_type_id
LEFT JOIN prop_string_value s ON s.id = v.long_value
WHERE c.java_class_name IS NOT NULL AND content IS NOT NULL
GROUP BY ALL
HAVING n_values > 1
