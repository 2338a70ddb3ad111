-- The values of the newest string class.
-- uses: string_classes
SELECT * FROM prop_value WHERE actual_type_id = (SELECT max(id) FROM string_classes)
