-- transfer_history after loading the gameweeks in a table "loading" that the caller defines.
SELECT gw, ent_id AS id, cost FROM $newest_squads
WHERE gw IN (SELECT gw FROM loading) AND ent_id IN (SELECT id FROM managers)
UNION ALL BY NAME
SELECT * FROM transfer_history WHERE gw NOT IN (SELECT gw FROM loading)
