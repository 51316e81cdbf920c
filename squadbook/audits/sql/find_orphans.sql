SELECT child, missing_id, count(*) AS row_count, min(gw) AS first_gw, max(gw) AS last_gw
FROM (
    SELECT 'picks.ent_id' AS child, ent_id AS missing_id, gw
        FROM picks ANTI JOIN managers ON id = ent_id
    UNION ALL SELECT 'picks.el_id', el_id, gw FROM picks ANTI JOIN players ON id = el_id
    UNION ALL SELECT 'transfer_history.id', id, gw
        FROM transfer_history ANTI JOIN managers USING (id)
    UNION ALL SELECT 'player_attributes.id', id, gw
        FROM player_attributes ANTI JOIN players USING (id)
    UNION ALL SELECT 'fixtures.team_h', team_h, event FROM fixtures ANTI JOIN teams ON id = team_h
    UNION ALL SELECT 'fixtures.team_a', team_a, event FROM fixtures ANTI JOIN teams ON id = team_a)
WHERE missing_id IS NOT NULL
GROUP BY child, missing_id
