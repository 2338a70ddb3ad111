-- The values that no redirect sends elsewhere.
SELECT v.* FROM prop_value v ANTI JOIN (FROM user_redirect WHERE to_id <> from_id) r ON r.from_id = v.id
