SELECT id, name FROM teams
UNION ALL
SELECT id, name
FROM (
    SELECT fetched_at, fetch_id, generate_subscripts(teams, 1) AS position,
           unnest(teams, recursive := true)
    FROM $game_snapshots)
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM teams)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, fetch_id, position) = 1
