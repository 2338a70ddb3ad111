-- Whether all of each context's components can be found, before and after.
-- uses: input_meanings, repaired_meanings, repaired_contexts
SELECT c.id, n.value_text AS name_space,
       (c.value1_prop_id IS NULL OR c.value1_prop_id IN (SELECT id FROM input_meanings WHERE findable))
           AND (c.value2_prop_id IS NULL OR c.value2_prop_id IN (SELECT id FROM input_meanings WHERE findable))
           AND (c.value3_prop_id IS NULL OR c.value3_prop_id IN (SELECT id FROM input_meanings WHERE findable))
           AS reachable_before,
       (r.value1_prop_id IS NULL OR r.value1_prop_id IN (SELECT id FROM repaired_meanings WHERE findable))
           AND (r.value2_prop_id IS NULL OR r.value2_prop_id IN (SELECT id FROM repaired_meanings WHERE findable))
           AND (r.value3_prop_id IS NULL OR r.value3_prop_id IN (SELECT id FROM repaired_meanings WHERE findable))
           AS reachable_after
FROM prop_unique_ctx c
JOIN repaired_contexts r ON r.id = c.id
LEFT JOIN input_meanings n ON n.id = c.value1_prop_id
