-- The apps that remain when those without an original are renamed, with their entries.
-- uses: entry_changes, value_merge_map, app_copy_map
SELECT a.id, coalesce(m.before_id, a.app_name_id) AS app_name_id, m.after_id IS NOT NULL AS renamed,
       (SELECT count(*) FROM entry_changes e WHERE coalesce(e.new_app, e.audit_app_id) = a.id) AS n_entries
FROM audit_app a
LEFT JOIN value_merge_map m ON m.after_id = a.app_name_id
WHERE a.id NOT IN (SELECT after_id FROM app_copy_map WHERE before_id IS NOT NULL)
