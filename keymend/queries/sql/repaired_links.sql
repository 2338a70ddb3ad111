-- The final links.
-- uses: link_changes
SELECT root_prop_id, prop_index, new_key AS key_prop_id, new_value AS value_prop_id FROM link_changes
