-- Every link with its new key and value.
-- uses: value_merge_map
SELECT l.*, coalesce(k.before_id, l.key_prop_id) AS new_key, coalesce(v.before_id, l.value_prop_id) AS new_value
FROM prop_link l
LEFT JOIN value_merge_map k ON k.after_id = l.key_prop_id
LEFT JOIN value_merge_map v ON v.after_id = l.value_prop_id
