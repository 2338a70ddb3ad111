-- The final entries.
-- uses: entry_changes
SELECT id, new_app AS audit_app_id, new_user AS audit_user_id, audit_time, audit_values_id FROM entry_changes
