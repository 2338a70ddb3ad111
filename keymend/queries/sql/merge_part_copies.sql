-- Each remaining part with its copies and all their order lines.
SELECT min(p_partkey) AS p_partkey, p_name, p_brand, count(*) - 1 AS n_copies, sum(n)::BIGINT AS n_lines
FROM (SELECT *, (SELECT count(*) FROM lineitem WHERE l_partkey = p_partkey) AS n FROM part) p
GROUP BY p_name, p_brand, CASE WHEN p_name IS NULL OR p_brand IS NULL THEN p.p_partkey END
