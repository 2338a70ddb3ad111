-- Each app that a copied value names, with the lowest app that the original names.
-- uses: value_merge_map
SELECT a.id AS after_id, min(o.id) AS before_id
FROM audit_app a
JOIN value_merge_map m ON m.after_id = a.app_name_id
LEFT JOIN audit_app o ON o.app_name_id = m.before_id
GROUP BY a.id
