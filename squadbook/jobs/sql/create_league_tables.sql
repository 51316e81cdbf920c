SELECT 'managers' AS table_name, 'club,id,name' AS column_names, count(*) AS row_count FROM managers
UNION ALL SELECT 'teams', 'id,name', count(*) FROM teams
UNION ALL SELECT 'positions', 'id,name', count(*) FROM positions
UNION ALL SELECT 'fixtures', 'event,team_a,team_a_difficulty,team_h,team_h_difficulty', count(*)
    FROM fixtures
UNION ALL SELECT 'players', 'element_type,id,team,web_name', count(*) FROM players
UNION ALL SELECT 'player_attributes', 'against,event_points,form,gw,ict,id,value,xpts', count(*)
    FROM player_attributes
UNION ALL SELECT 'picks', 'el_id,ent_id,gw,mult,points', count(*) FROM picks
UNION ALL SELECT 'transfer_history', 'cost,gw,id', count(*) FROM transfer_history
UNION ALL SELECT 'stat', 'bench,capt,club,gw,name,total,transfers,value', 0
