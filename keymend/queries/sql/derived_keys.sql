-- Classes and strings with the lookup key and checksum that their text gives.
-- uses: crc_table, dictionary_rows
SELECT d.*, lower(right(full_text, key_length)) AS expected_key,
       xor(4294967295, list_reduce(
           list_transform(regexp_extract_all(hex(encode(full_text)), '..'), lambda pair: ('0x' || pair)::BIGINT),
           lambda crc, byte: xor(crc >> 8, remainders[(xor(crc, byte) & 255) + 1]), 4294967295)) AS expected_crc
FROM (SELECT *, (SELECT remainders FROM crc_table) AS remainders FROM dictionary_rows) d
