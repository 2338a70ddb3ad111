-- The values after the moves to the original class, before any is deleted.
-- uses: repoint_string_values, value_moves
SELECT v.id, coalesce(m.before_type_id, v.actual_type_id) AS actual_type_id, v.persisted_type, v.long_value
FROM repoint_string_values v
LEFT JOIN value_moves m USING (id)
