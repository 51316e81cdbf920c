WITH newest AS (
    SELECT elements FROM $game_snapshots
    WHERE elements IS NOT NULL
    ORDER BY gw DESC, fetched_at DESC, fetch_id DESC LIMIT 1)
SELECT id, web_name, team, element_type
FROM (
    SELECT generate_subscripts(elements, 1) AS position, unnest(elements, recursive := true)
    FROM newest)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY position) = 1
UNION ALL
SELECT id, web_name, team, element_type FROM players WHERE NOT EXISTS (FROM newest)
