-- A resumed repair ends with the plain repair's tables.
-- uses: repaired_totals
SELECT * FROM repaired_totals
