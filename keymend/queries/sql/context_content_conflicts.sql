-- The (key, value) pairs that colliding contexts share, and those that only one has.
-- uses: context_collisions, repaired_links
SELECT after_id, before_id, count(*) FILTER (in_after AND in_before) AS n_common,
       count(*) FILTER (in_after AND NOT in_before) AS n_only_after,
       count(*) FILTER (in_before AND NOT in_after) AS n_only_before, n_only_after = 0 AS safe_to_drop
FROM context_collisions
LEFT JOIN (
    SELECT after_id, before_id, bool_or(member = after_id) AS in_after, bool_or(member = before_id) AS in_before
    FROM (SELECT after_id, before_id, unnest([after_id, before_id]) AS member FROM context_collisions)
    JOIN prop_unique_ctx c ON c.id = member
    JOIN repaired_links l ON l.root_prop_id = c.prop1_id
    GROUP BY after_id, before_id, l.key_prop_id, l.value_prop_id
) USING (after_id, before_id)
GROUP BY after_id, before_id
