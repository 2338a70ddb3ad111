-- The classes without the newest copy of each.
-- uses: class_copy_map
SELECT c.* FROM prop_class c ANTI JOIN class_copy_map m ON m.after_id = c.id
