-- The lowest and the highest id of each repeated class name.
SELECT java_class_name, min(id) AS before_id, max(id) AS after_id
FROM prop_class
WHERE java_class_name IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
