-- The entries whose user is surely not in a list.
SELECT 'from_id' AS list_name, id, audit_user_id
FROM audit_entry WHERE audit_user_id NOT IN (SELECT from_id FROM user_redirect)
UNION ALL
SELECT 'to_id', id, audit_user_id
FROM audit_entry WHERE audit_user_id NOT IN (SELECT to_id FROM user_redirect)
