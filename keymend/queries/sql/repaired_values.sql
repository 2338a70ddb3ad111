-- The final values.
-- uses: moved_values, value_merge_map
SELECT v.* FROM moved_values v ANTI JOIN value_merge_map m ON m.after_id = v.id
