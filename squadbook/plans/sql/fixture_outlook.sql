WITH coming AS (
    SELECT ent_id, el_id, team, unnest([17, 18, 19, 20, 21]) AS gw
    FROM picks JOIN players ON id = el_id WHERE picks.gw = 16),
games AS (
    SELECT *, count(venue) OVER (PARTITION BY ent_id, el_id, gw) AS player_matches
    FROM coming LEFT JOIN $match_sides USING (gw, team))
SELECT ent_id, gw, count(venue) AS matches, count(*) FILTER (player_matches = 0) AS blank_players,
       count(DISTINCT el_id) FILTER (player_matches >= 2) AS double_players,
       avg(difficulty) AS mean_difficulty
FROM games GROUP BY ent_id, gw
