-- The links whose value has a redirect.
SELECT * FROM prop_link WHERE value_prop_id IN (SELECT from_id FROM user_redirect)
