-- Both teams of every distinct fixture row.
WITH matches AS (SELECT DISTINCT * FROM fixtures)
SELECT event AS gw, team_h AS team, team_a AS against, 'home' AS venue,
       team_h_difficulty AS difficulty
FROM matches
UNION ALL SELECT event, team_a, team_h, 'away', team_a_difficulty FROM matches
