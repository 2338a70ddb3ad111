-- Walks backwards from every end; an id that is never reached is circular.
-- uses: stream_id_map_upsert
WITH RECURSIVE
    steps AS (SELECT from_id, to_id FROM stream_id_map_upsert WHERE to_id <> from_id),
    walk (id, final_id, n_hops) AS (
        SELECT id, id, 0::BIGINT
        FROM (SELECT unnest([from_id, to_id]) AS id FROM stream_id_map_upsert EXCEPT SELECT from_id FROM steps)
        UNION ALL
        SELECT s.from_id, w.final_id, w.n_hops + 1 FROM walk w JOIN steps s ON s.to_id = w.id)
SELECT r.from_id, w.final_id, w.n_hops, w.id IS NULL AS circular
FROM stream_id_map_upsert r
LEFT JOIN walk w ON w.id = r.from_id
