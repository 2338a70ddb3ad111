-- Every entry row with its new app and user.
-- uses: app_copy_map, value_merge_map
SELECT e.*, a.after_id IS NOT NULL AS copied_app, u.after_id IS NOT NULL AS copied_user,
       if(a.after_id IS NULL, e.audit_app_id, a.before_id) AS new_app,
       coalesce(u.before_id, e.audit_user_id) AS new_user
FROM audit_entry e
LEFT JOIN app_copy_map a ON a.after_id = e.audit_app_id
LEFT JOIN value_merge_map u ON u.after_id = e.audit_user_id
