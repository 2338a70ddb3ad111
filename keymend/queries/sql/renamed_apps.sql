-- Every app under its surviving name, with the lowest app of that name.
-- uses: value_map_all_copies
SELECT *, if(app_name_id IS NULL, id, min(id) OVER (PARTITION BY app_name_id)) AS keeper_id
FROM (
    SELECT a.* REPLACE (coalesce(m.before_id, a.app_name_id) AS app_name_id)
    FROM audit_app a
    LEFT JOIN value_map_all_copies m ON m.after_id = a.app_name_id)
