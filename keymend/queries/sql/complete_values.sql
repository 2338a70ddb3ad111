-- The values after the complete repair.
-- uses: resolved_values, value_map_all_copies
SELECT v.* FROM resolved_values v ANTI JOIN value_map_all_copies m ON m.after_id = v.id
