-- Each link's value, redirected where there is exactly one redirect.
-- uses: redirect_matches
SELECT l.* REPLACE (if(m.n_rows = 1, m.to_id, l.value_prop_id) AS value_prop_id),
       CASE WHEN m.n_rows = 1 THEN 'updated' WHEN m.n_rows > 1 THEN 'ambiguous' ELSE 'unmatched' END AS outcome
FROM prop_link l
LEFT JOIN redirect_matches m ON m.from_id = l.value_prop_id
