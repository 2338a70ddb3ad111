-- The entries whose user has no value.
SELECT e.* FROM audit_entry e ANTI JOIN prop_value v ON v.id = e.audit_user_id WHERE e.audit_user_id IS NOT NULL
