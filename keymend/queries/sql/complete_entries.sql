-- The entries after the complete repair, and whether each changed.
-- uses: renamed_apps, value_map_all_copies
SELECT e.* REPLACE (coalesce(a.keeper_id, e.audit_app_id) AS audit_app_id,
                    coalesce(u.before_id, e.audit_user_id) AS audit_user_id),
       a.keeper_id <> a.id OR u.after_id IS NOT NULL AS updated
FROM audit_entry e
LEFT JOIN renamed_apps a ON a.id = e.audit_app_id
LEFT JOIN value_map_all_copies u ON u.after_id = e.audit_user_id
