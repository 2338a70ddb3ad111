-- The values of copied classes that neither merge nor move.
-- uses: copy_class_values, value_merge_map, value_moves
SELECT *
FROM copy_class_values
WHERE id NOT IN (SELECT after_id FROM value_merge_map) AND id NOT IN (SELECT id FROM value_moves)
