-- The apps without those that a copied value names.
-- uses: value_merge_map
SELECT a.* FROM audit_app a ANTI JOIN value_merge_map m ON m.after_id = a.app_name_id
