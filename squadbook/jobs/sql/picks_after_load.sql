-- picks after loading the gameweeks in a table "loading" that the caller defines.
SELECT gw, ent_id, el_id, mult, points FROM $stream_load_picks WHERE gw IN (SELECT gw FROM loading)
UNION ALL BY NAME
SELECT * FROM picks WHERE gw NOT IN (SELECT gw FROM loading)
