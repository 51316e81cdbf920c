-- The picks and penalties that count towards standings, stacked.
SELECT ent_id, name, club, gw, mult, points, value FROM $player_info
UNION ALL BY NAME
SELECT id AS ent_id, name, club, gw, cost FROM transfer_history JOIN managers USING (id)
