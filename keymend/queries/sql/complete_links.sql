-- The links after the complete repair, and whether each changed.
-- uses: value_map_all_copies
SELECT l.root_prop_id, l.prop_index, coalesce(k.before_id, l.key_prop_id) AS key_prop_id,
       coalesce(v.before_id, l.value_prop_id) AS value_prop_id, coalesce(k.after_id, v.after_id) IS NOT NULL AS updated
FROM prop_link l
LEFT JOIN value_map_all_copies k ON k.after_id = l.key_prop_id
LEFT JOIN value_map_all_copies v ON v.after_id = l.value_prop_id
