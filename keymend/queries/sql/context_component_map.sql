-- Every context's components beside the ids that they map to.
-- uses: value_merge_map
SELECT c.id, c.value1_prop_id AS value1_after, c.value2_prop_id AS value2_after, c.value3_prop_id AS value3_after,
       m1.before_id AS value1_before, m2.before_id AS value2_before, m3.before_id AS value3_before, c.prop1_id
FROM prop_unique_ctx c
LEFT JOIN value_merge_map m1 ON m1.after_id = c.value1_prop_id
LEFT JOIN value_merge_map m2 ON m2.after_id = c.value2_prop_id
LEFT JOIN value_merge_map m3 ON m3.after_id = c.value3_prop_id
