-- The contexts once the third component is rewritten wherever no blocked triple can result.
-- uses: contexts_after_component_2, context_collisions
SELECT * REPLACE (
    CASE WHEN value3_before IS NOT NULL AND prop1_id IS NOT NULL AND id NOT IN (
        SELECT c.id
        FROM contexts_after_component_2 c
        JOIN context_collisions b
          ON b.value1_before = c.value1_prop_id AND b.value2_before = c.value2_prop_id
         AND b.value3_before = c.value3_before
        UNION ALL
        SELECT c.id
        FROM (FROM contexts_after_component_2 WHERE value1_prop_id IS NULL OR value2_prop_id IS NULL) c
        JOIN context_collisions b ON b.value3_before = c.value3_before
        WHERE coalesce(b.value1_before = c.value1_prop_id, true) AND coalesce(b.value2_before = c.value2_prop_id, true))
    THEN value3_before ELSE value3_prop_id END AS value3_prop_id)
FROM contexts_after_component_2
