-- The entries and links of each merged value and of its original.
-- uses: value_merge_map
SELECT after_id, before_id,
       (SELECT count(*) FROM audit_entry WHERE audit_user_id = before_id) AS entries_before,
       (SELECT count(*) FROM audit_entry WHERE audit_user_id = after_id) AS entries_after,
       (SELECT count(*) FROM prop_link WHERE key_prop_id = before_id)
           + (SELECT count(*) FROM prop_link WHERE value_prop_id = before_id) AS links_before,
       (SELECT count(*) FROM prop_link WHERE key_prop_id = after_id)
           + (SELECT count(*) FROM prop_link WHERE value_prop_id = after_id) AS links_after
FROM value_merge_map
