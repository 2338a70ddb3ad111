-- The redirect in force for each id.
SELECT from_id, to_id, noted_at, count(*) OVER (PARTITION BY from_id) AS n_rows
FROM user_redirect
QUALIFY row_number() OVER (PARTITION BY from_id ORDER BY noted_at DESC NULLS LAST, to_id DESC NULLS LAST) = 1
