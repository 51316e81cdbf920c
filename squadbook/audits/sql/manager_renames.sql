WITH changes AS (
    FROM $league_listings
    WINDOW history AS (PARTITION BY ent_id ORDER BY fetched_at, fetch_id, position)
    QUALIFY name IS DISTINCT FROM lag(name) OVER history
        OR club IS DISTINCT FROM lag(club) OVER history)
SELECT ent_id, (row_number() OVER history)::INTEGER AS version, c.name, c.club,
       fetched_at AT TIME ZONE 'UTC' AS valid_from,
       lead(fetched_at) OVER history AT TIME ZONE 'UTC' AS valid_to,
       m.name IS NOT DISTINCT FROM c.name AND m.club IS NOT DISTINCT FROM c.club AS is_stored
FROM changes c LEFT JOIN managers m ON m.id = c.ent_id
WINDOW history AS (PARTITION BY ent_id ORDER BY fetched_at, fetch_id, position)
