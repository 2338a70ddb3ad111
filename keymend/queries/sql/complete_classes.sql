-- The classes after the complete repair.
-- uses: class_originals
SELECT * FROM prop_class WHERE id NOT IN (SELECT id FROM class_originals WHERE id > original_id)
