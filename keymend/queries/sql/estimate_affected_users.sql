-- Each app's distinct users, and those that are copies.
-- uses: value_merge_map
SELECT audit_app_id, count(*) AS n_rows, count(DISTINCT audit_user_id) AS n_users,
       count(DISTINCT after_id) AS n_copied_users
FROM audit_entry
LEFT JOIN value_merge_map ON after_id = audit_user_id
GROUP BY ALL
