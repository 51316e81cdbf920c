SELECT ent_id, el_id,
       CASE WHEN stored.gw IS NULL THEN 'added' WHEN landed.gw IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       stored.mult AS old_mult, landed.mult AS new_mult,
       stored.points AS old_points, landed.points AS new_points
FROM (FROM picks WHERE gw = 16) AS stored
FULL JOIN (FROM $stream_load_picks WHERE gw = 16) AS landed USING (ent_id, el_id)
WHERE stored.mult IS DISTINCT FROM landed.mult OR stored.points IS DISTINCT FROM landed.points
