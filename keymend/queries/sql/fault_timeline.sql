-- The entries per day that point at copies.
-- uses: entry_changes
SELECT audit_time::DATE AS audit_day, count(*) AS n_entries, count(*) FILTER (copied_user) AS n_copy_user,
       count(*) FILTER (copied_app) AS n_copy_app, count(*) FILTER (copied_user OR copied_app) AS n_stale,
       n_stale / n_entries AS stale_share
FROM (SELECT DISTINCT * FROM entry_changes)
GROUP BY audit_day
