-- The contexts with a mapped component whose target is another context's too.
-- uses: context_component_map
SELECT id, target1, target2, target3, n_mapped, n_sharing, holder_id
FROM (
    SELECT *, count(*) OVER (PARTITION BY target1, target2, target3) AS n_sharing
    FROM (
        SELECT id, coalesce(value1_before, value1_after) AS target1, coalesce(value2_before, value2_after) AS target2,
               coalesce(value3_before, value3_after) AS target3,
               list_count([value1_before, value2_before, value3_before])::INTEGER AS n_mapped
        FROM context_component_map)
    WHERE COLUMNS(*) IS NOT NULL)
LEFT JOIN (SELECT value1_prop_id, value2_prop_id, value3_prop_id, min(id) FROM prop_unique_ctx GROUP BY ALL)
    holders (target1, target2, target3, holder_id) USING (target1, target2, target3)
WHERE n_mapped > 0 AND n_sharing > 1
