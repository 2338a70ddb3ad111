-- Each entry's distinct repaired links in readable form.
-- uses: repaired_links, repaired_meanings
SELECT e.id AS entry_id, l.prop_index, k.value_text AS key_text, v.class_name AS value_class, v.value_text,
       v.value_number
FROM (SELECT DISTINCT id, audit_values_id FROM audit_entry) e
JOIN (SELECT DISTINCT * FROM repaired_links) l ON l.root_prop_id = e.audit_values_id
LEFT JOIN repaired_meanings k ON k.id = l.key_prop_id
LEFT JOIN repaired_meanings v ON v.id = l.value_prop_id
