SELECT gw, ent_id, el_id, mult,
       CASE WHEN players.id IS NULL THEN 'unknown_player'
            WHEN NOT EXISTS (FROM fixtures WHERE event = gw AND team IN (team_h, team_a))
                THEN 'no_fixture'
            ELSE 'no_attributes' END AS reason
FROM $newest_picks p LEFT JOIN players ON players.id = el_id
WHERE gw IN (16, 17) AND ent_id IN (SELECT id FROM managers)
  AND NOT EXISTS (FROM player_attributes a WHERE a.gw = p.gw AND a.id = p.el_id)
