SELECT p.gw, ent_id, el_id, mult, event_points AS points, fetch_id
FROM $newest_picks p JOIN player_attributes a ON a.gw = p.gw AND a.id = p.el_id
WHERE ent_id IN (SELECT id FROM managers)
