-- Each fully mapped context with each context that holds its mapped triple.
-- uses: context_component_map
SELECT m.id AS after_id, h.id AS before_id, m.* EXCLUDE (id)
FROM context_component_map m
JOIN prop_unique_ctx h
  ON h.value1_prop_id = m.value1_before AND h.value2_prop_id = m.value2_before AND h.value3_prop_id = m.value3_before
