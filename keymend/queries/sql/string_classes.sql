-- The classes whose values hold string ids.
SELECT id FROM prop_class WHERE java_class_name = 'java.lang.String'
