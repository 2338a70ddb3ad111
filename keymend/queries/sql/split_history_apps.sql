-- The entries of each copied app and of its original.
-- uses: app_copy_map
SELECT after_id, before_id,
       (SELECT count(*) FROM audit_entry WHERE audit_app_id = before_id) AS n_before,
       (SELECT count(*) FROM audit_entry WHERE audit_app_id = after_id) AS n_after,
       (SELECT max(audit_time) FROM audit_entry WHERE audit_app_id = before_id) AS last_before,
       (SELECT min(audit_time) FROM audit_entry WHERE audit_app_id = after_id) AS first_after
FROM app_copy_map
