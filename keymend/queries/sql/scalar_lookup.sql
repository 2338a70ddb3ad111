-- Each entry with its user's only redirect.
-- uses: redirect_matches
SELECT e.id, e.audit_user_id, CASE WHEN m.n_rows = 1 THEN m.to_id END AS to_id, coalesce(m.n_rows, 0) AS n_matches
FROM audit_entry e
LEFT JOIN redirect_matches m ON m.from_id = e.audit_user_id
