-- Per redirected id: its rows, its distinct targets (null being one), and one of them.
SELECT from_id, count(*) AS n_rows, count(DISTINCT [to_id]) AS n_targets, min(to_id) AS to_id
FROM user_redirect
GROUP BY from_id
