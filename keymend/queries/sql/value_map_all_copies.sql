-- Every resolved value but the lowest of its class and payload.
-- uses: resolved_values
SELECT id AS after_id, min(id) OVER (PARTITION BY actual_type_id, long_value) AS before_id,
       actual_type_id AS type_id, long_value
FROM resolved_values
WHERE actual_type_id IS NOT NULL AND long_value IS NOT NULL
QUALIFY after_id > before_id
