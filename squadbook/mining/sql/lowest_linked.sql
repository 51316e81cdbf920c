-- For a caller's table "ties" (ent_id, tie): the lowest ent_id that each one has a chain to.
WITH RECURSIVE spokes AS (
    SELECT DISTINCT ent_id, min(ent_id) OVER (PARTITION BY tie) AS hub FROM ties),
links AS (SELECT ent_id AS source, hub AS target FROM spokes UNION SELECT hub, ent_id FROM spokes),
reached(origin, ent_id) AS (
    SELECT ent_id, ent_id FROM spokes GROUP BY ent_id HAVING min(hub) = ent_id
    UNION
    SELECT origin, target FROM reached JOIN links ON source = ent_id WHERE target > origin)
SELECT ent_id, min(origin) AS lowest FROM reached GROUP BY ent_id
