-- The contexts once the first component is rewritten wherever no blocked triple can result.
-- uses: contexts_with_map, context_collisions
SELECT * REPLACE (
    CASE WHEN value1_before IS NOT NULL AND prop1_id IS NOT NULL AND id NOT IN (
        SELECT c.id
        FROM contexts_with_map c
        JOIN context_collisions b
          ON b.value1_before = c.value1_before AND b.value2_before = c.value2_prop_id
         AND b.value3_before = c.value3_prop_id
        UNION ALL
        SELECT c.id
        FROM (FROM contexts_with_map WHERE value2_prop_id IS NULL OR value3_prop_id IS NULL) c
        JOIN context_collisions b ON b.value1_before = c.value1_before
        WHERE coalesce(b.value2_before = c.value2_prop_id, true) AND coalesce(b.value3_before = c.value3_prop_id, true))
    THEN value1_before ELSE value1_prop_id END AS value1_prop_id)
FROM contexts_with_map
