-- The apps after the complete repair.
-- uses: renamed_apps
SELECT * EXCLUDE (keeper_id) FROM renamed_apps WHERE id = keeper_id
