-- The first fifty merged values of each class, by the CRC-32 of their id.
-- uses: crc_table, value_merge_map
SELECT java_class_name,
       (row_number() OVER (PARTITION BY java_class_name ORDER BY draw, after_id))::INTEGER AS sample_rank,
       after_id, before_id, count(*) OVER (PARTITION BY java_class_name) AS n_in_class
FROM (
    SELECT *, xor(4294967295, list_reduce(
        list_transform(regexp_extract_all(hex(encode(after_id::VARCHAR)), '..'), lambda pair: ('0x' || pair)::BIGINT),
        lambda crc, byte: xor(crc >> 8, remainders[(xor(crc, byte) & 255) + 1]), 4294967295)) AS draw
    FROM (SELECT *, (SELECT remainders FROM crc_table) AS remainders FROM value_merge_map)) m
JOIN prop_class c ON c.id = m.actual_type_id
QUALIFY sample_rank <= 50
