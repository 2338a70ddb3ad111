-- The contexts as given, with the ids that their components map to.
-- uses: context_component_map
SELECT c.*, m.value1_before, m.value2_before, m.value3_before
FROM prop_unique_ctx c
JOIN context_component_map m USING (id)
