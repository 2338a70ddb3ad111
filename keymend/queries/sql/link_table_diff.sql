-- The links that are held a different number of times before and after.
-- uses: repaired_links
SELECT root_prop_id, prop_index, key_prop_id, value_prop_id,
       count(*) FILTER (state = 'before') AS n_before, count(*) FILTER (state = 'after') AS n_after
FROM (SELECT *, 'before' AS state FROM prop_link UNION ALL SELECT *, 'after' FROM repaired_links)
GROUP BY ALL
HAVING n_before <> n_after
