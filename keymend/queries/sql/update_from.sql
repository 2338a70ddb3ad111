-- Each entry's user, redirected where the redirects agree.
-- uses: redirect_matches
SELECT e.id, if(m.n_targets = 1, m.to_id, e.audit_user_id) AS audit_user_id,
       CASE WHEN m.n_targets = 1 THEN 'updated' WHEN m.n_targets > 1 THEN 'conflict' ELSE 'unmatched' END AS outcome
FROM audit_entry e
LEFT JOIN redirect_matches m ON m.from_id = e.audit_user_id
