-- Each repaired entry once.
-- uses: repaired_entries
SELECT DISTINCT * FROM repaired_entries
