-- The contexts once the second component is rewritten wherever no blocked triple can result.
-- uses: contexts_after_component_1, context_collisions
SELECT * REPLACE (
    CASE WHEN value2_before IS NOT NULL AND prop1_id IS NOT NULL AND id NOT IN (
        SELECT c.id
        FROM contexts_after_component_1 c
        JOIN context_collisions b
          ON b.value1_before = c.value1_prop_id AND b.value2_before = c.value2_before
         AND b.value3_before = c.value3_prop_id
        UNION ALL
        SELECT c.id
        FROM (FROM contexts_after_component_1 WHERE value1_prop_id IS NULL OR value3_prop_id IS NULL) c
        JOIN context_collisions b ON b.value2_before = c.value2_before
        WHERE coalesce(b.value1_before = c.value1_prop_id, true) AND coalesce(b.value3_before = c.value3_prop_id, true))
    THEN value2_before ELSE value2_prop_id END AS value2_prop_id)
FROM contexts_after_component_1
