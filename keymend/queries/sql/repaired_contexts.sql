-- The contexts after all three components have had their turn.
-- uses: contexts_after_component_3
SELECT id, version, value1_prop_id, value2_prop_id, value3_prop_id, prop1_id FROM contexts_after_component_3
