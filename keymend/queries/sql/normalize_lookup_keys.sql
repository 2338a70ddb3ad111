-- The key of every class and string, lower-cased where the row has a text that no other row has.
-- uses: dictionary_rows
SELECT table_name, id,
       if(count(*) OVER (PARTITION BY table_name, full_text) = 1, lower(stored_key), stored_key) AS lookup_key
FROM dictionary_rows
