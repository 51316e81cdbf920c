SELECT gw, id AS ent_id, 'no_picks' AS problem FROM transfer_history h
WHERE NOT EXISTS (FROM picks p WHERE p.gw = h.gw AND p.ent_id = h.id)
UNION ALL
SELECT DISTINCT gw, ent_id, 'no_cost' FROM picks p
WHERE NOT EXISTS (FROM transfer_history h WHERE h.gw = p.gw AND id = ent_id)
UNION ALL
SELECT gw, id, 'unknown_cost' FROM transfer_history WHERE cost IS NULL
UNION ALL
SELECT gw, ent_id, if(bool_or(mult >= 2), 'several_captains', 'no_captain') FROM picks
GROUP BY gw, ent_id HAVING count(*) FILTER (mult >= 2) <> 1
UNION ALL
SELECT DISTINCT gw, ent_id, 'invalid_multiplier' FROM picks WHERE mult IS NULL OR mult < 0
