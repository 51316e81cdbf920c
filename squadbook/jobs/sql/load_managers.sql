SELECT id, club, name FROM managers
UNION ALL
SELECT ent_id, club, name FROM $league_listings
WHERE ent_id NOT IN (SELECT id FROM managers)
QUALIFY row_number() OVER (PARTITION BY ent_id ORDER BY fetched_at, fetch_id, position) = 1
