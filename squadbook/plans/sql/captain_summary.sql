SELECT name, web_name AS captain, active_chip, -cost AS transfer_cost
FROM $player_info JOIN $newest_squads USING (gw, ent_id)
WHERE gw = 16 AND mult >= 2
