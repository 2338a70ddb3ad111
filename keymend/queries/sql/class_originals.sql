-- Every named class with the lowest id of its name.
SELECT id, java_class_name, min(id) OVER (PARTITION BY java_class_name) AS original_id
FROM prop_class
WHERE java_class_name IS NOT NULL
