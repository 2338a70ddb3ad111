-- The oldest and the newest of each repeated part, with their order lines.
SELECT *, (SELECT count(*) FROM lineitem WHERE l_partkey = after_id) AS n_lines_moved,
       (SELECT count(*) FROM lineitem WHERE l_partkey = before_id) AS n_lines_kept
FROM (
    SELECT p_name, p_brand, min(p_partkey) AS before_id, max(p_partkey) AS after_id
    FROM part
    WHERE p_name IS NOT NULL AND p_brand IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1)
