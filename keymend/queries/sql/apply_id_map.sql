-- The control figures of the store once the redirected accounts are merged.
-- uses: resolve_id_map_chains
WITH
    id_map AS (
        SELECT from_id, final_id
        FROM resolve_id_map_chains
        WHERE n_hops > 0 AND final_id IN (SELECT id FROM prop_value)),
    contexts AS (
        SELECT id, prop1_id, coalesce(a.from_id, b.from_id, c.from_id) IS NOT NULL AS updated,
               [coalesce(a.final_id, value1_prop_id), coalesce(b.final_id, value2_prop_id),
                coalesce(c.final_id, value3_prop_id)] AS triple
        FROM prop_unique_ctx
        LEFT JOIN id_map a ON a.from_id = value1_prop_id
        LEFT JOIN id_map b ON b.from_id = value2_prop_id
        LEFT JOIN id_map c ON c.from_id = value3_prop_id),
    apps AS (
        SELECT id, audit_model_id, disabled_paths_id, from_id IS NOT NULL AS updated,
               coalesce(final_id, app_name_id) AS name_id,
               if(name_id IS NULL, id, min(id) OVER (PARTITION BY name_id)) AS survivor_id
        FROM audit_app
        LEFT JOIN id_map ON from_id = app_name_id),
    fates (table_name, kept, updated, ids) AS (
        SELECT 'prop_class', true, false, [id, java_class_name_crc] FROM prop_class
        UNION ALL
        SELECT 'prop_string_value', true, false, [id, string_crc] FROM prop_string_value
        UNION ALL
        SELECT 'prop_value', id NOT IN (SELECT from_id FROM id_map), false, [id, actual_type_id, long_value]
        FROM prop_value
        UNION ALL
        SELECT 'prop_unique_ctx', list_count(triple) < 3 OR id = min(id) OVER (PARTITION BY triple), updated,
               [id, prop1_id] || triple
        FROM contexts
        UNION ALL
        SELECT 'prop_link', true, coalesce(k.from_id, v.from_id) IS NOT NULL,
               [root_prop_id, coalesce(k.final_id, key_prop_id), coalesce(v.final_id, value_prop_id)]
        FROM prop_link
        LEFT JOIN id_map k ON k.from_id = key_prop_id
        LEFT JOIN id_map v ON v.from_id = value_prop_id
        UNION ALL
        SELECT 'audit_app', id = survivor_id, updated, [id, name_id, audit_model_id, disabled_paths_id] FROM apps
        UNION ALL
        SELECT 'audit_entry', true, a.id <> a.survivor_id OR from_id IS NOT NULL,
               [e.id, coalesce(a.survivor_id, audit_app_id), coalesce(final_id, audit_user_id), audit_values_id]
        FROM audit_entry e
        LEFT JOIN apps a ON a.id = audit_app_id
        LEFT JOIN id_map ON from_id = audit_user_id)
SELECT table_name, count(kept) AS n_in, count(*) FILTER (kept) AS n_out,
       count(*) FILTER (kept AND updated) AS n_updated,
       coalesce(sum(list_sum(ids)) FILTER (kept), 0)::DECIMAL(38, 0) AS id_sum
FROM unnest([
    'prop_class', 'prop_string_value', 'prop_value', 'prop_unique_ctx', 'prop_link', 'audit_app', 'audit_entry'
]) store (table_name)
LEFT JOIN fates USING (table_name)
GROUP BY table_name
