SELECT id, name FROM positions
UNION ALL
SELECT id, singular_name
FROM (
    SELECT fetched_at, fetch_id, generate_subscripts(element_types, 1) AS position,
           unnest(element_types, recursive := true)
    FROM $game_snapshots)
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM positions)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, fetch_id, position) = 1
