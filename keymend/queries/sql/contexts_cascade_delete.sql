-- The repaired contexts that name no deleted value.
-- uses: repaired_contexts, value_merge_map
SELECT c.*
FROM repaired_contexts c
ANTI JOIN value_merge_map m1 ON m1.after_id = c.value1_prop_id
ANTI JOIN value_merge_map m2 ON m2.after_id = c.value2_prop_id
ANTI JOIN value_merge_map m3 ON m3.after_id = c.value3_prop_id
