-- The classes and strings whose stored key or checksum isn't the derived one.
-- uses: derived_keys
SELECT table_name, id, expected_key, expected_crc,
       CASE WHEN stored_key = expected_key THEN 'ok' WHEN stored_key IS NULL THEN 'missing'
            WHEN lower(stored_key) = expected_key THEN 'case' ELSE 'wrong' END AS key_state,
       CASE WHEN stored_crc = expected_crc THEN 'ok' WHEN stored_crc IS NULL THEN 'missing'
            ELSE 'wrong' END AS crc_state
FROM derived_keys
WHERE full_text IS NOT NULL AND (key_state <> 'ok' OR crc_state <> 'ok')
