-- The contexts whose triple surely differs from every edited context's.
SELECT id, value1_prop_id, value2_prop_id, value3_prop_id
FROM prop_unique_ctx c
WHERE NOT EXISTS (
    FROM prop_unique_ctx e
    WHERE e.version > 0 AND coalesce(e.value1_prop_id = c.value1_prop_id, true)
      AND coalesce(e.value2_prop_id = c.value2_prop_id, true) AND coalesce(e.value3_prop_id = c.value3_prop_id, true))
