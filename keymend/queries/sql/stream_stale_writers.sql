-- The hours and apps with entries that point at copies.
-- uses: entry_changes
SELECT date_trunc('hour', audit_time) AS hour_start, audit_app_id, count(*) AS n_entries,
       count(*) FILTER (copied_app OR copied_user) AS n_stale
FROM (SELECT DISTINCT * FROM entry_changes WHERE audit_time IS NOT NULL)
GROUP BY ALL
HAVING n_stale > 0
