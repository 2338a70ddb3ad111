-- The contexts after the complete repair.
-- uses: contexts_merged
SELECT * EXCLUDE (n_merged) FROM contexts_merged
