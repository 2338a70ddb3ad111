-- Each entry with the names of its app and user after the plain repair.
-- uses: entry_changes, repaired_apps, repaired_meanings
SELECT DISTINCT e.id, e.audit_time, n.value_text AS app_name, u.value_text AS user_name,
       e.copied_app OR e.copied_user AS repointed
FROM entry_changes e
LEFT JOIN repaired_apps a ON a.id = e.new_app
LEFT JOIN repaired_meanings n ON n.id = a.app_name_id
LEFT JOIN repaired_meanings u ON u.id = e.new_user
