-- Every string but the lowest of its text and checksum.
SELECT id AS after_id, min(id) OVER same AS before_id, count(*) OVER same AS n_rows, id = max(id) OVER same AS is_newest
FROM prop_string_value
WINDOW same AS (PARTITION BY string_value, string_crc)
QUALIFY after_id > before_id
