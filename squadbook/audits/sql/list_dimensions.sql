SELECT 'managers' AS source, id, name AS label FROM managers
UNION ALL SELECT 'teams', id, name FROM teams
UNION ALL SELECT 'positions', id, name FROM positions
UNION ALL SELECT 'players', id, web_name FROM players
UNION ALL SELECT 'fixtures', event, team_h::VARCHAR FROM fixtures
