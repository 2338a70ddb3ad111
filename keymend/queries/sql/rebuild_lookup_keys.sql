-- Every class and string with its rebuilt key and checksum.
-- uses: derived_keys
SELECT table_name, id, if(full_text IS NULL, stored_key, expected_key) AS lookup_key,
       if(full_text IS NULL, stored_crc, expected_crc) AS checksum,
       lookup_key IS DISTINCT FROM stored_key OR checksum IS DISTINCT FROM stored_crc AS changed
FROM derived_keys
