-- What each value of the input stands for, and whether the application can find it.
SELECT v.id, c.java_class_name AS class_name, s.string_value AS value_text,
       CASE WHEN c.java_class_name <> 'java.lang.String' THEN v.long_value END AS value_number,
       coalesce(value_text, value_number::VARCHAR) AS content,
       c.java_class_name IS NOT NULL AND c.is_oldest
           AND (c.java_class_name <> 'java.lang.String' OR coalesce(s.is_oldest, false)) AS findable
FROM prop_value v
LEFT JOIN (SELECT *, id = min(id) OVER (PARTITION BY java_class_name) AS is_oldest FROM prop_class) c
  ON c.id = v.actual_type_id
LEFT JOIN (SELECT *, id = min(id) OVER (PARTITION BY string_value, string_crc) AS is_oldest FROM prop_string_value) s
  ON s.id = CASE WHEN c.java_class_name = 'java.lang.String' THEN v.long_value END
