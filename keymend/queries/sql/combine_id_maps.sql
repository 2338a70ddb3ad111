-- Spreads each id that is lower than all its neighbours over its group, and takes the lowest.
-- uses: value_merge_map
WITH RECURSIVE
    pairs (a, b) AS (
        SELECT after_id, before_id FROM value_merge_map
        UNION SELECT from_id, to_id FROM user_redirect WHERE to_id <> from_id),
    edges AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
    reached (id, origin) AS (
        SELECT a, a FROM edges GROUP BY a HAVING a < min(b)
        UNION
        SELECT e.b, r.origin FROM reached r JOIN edges e ON e.a = r.id WHERE e.b > r.origin)
SELECT id, min(origin) AS survivor_id, count(*) OVER (PARTITION BY min(origin)) AS n_members
FROM reached
GROUP BY id
