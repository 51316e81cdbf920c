WITH single_matches AS (FROM $match_sides QUALIFY count(*) OVER (PARTITION BY gw, team) = 1)
SELECT venue, difficulty, count(*) AS pick_count, count(*) FILTER (mult >= 2) AS captain_count,
       avg(mult * points) AS mean_points
FROM picks JOIN players ON id = el_id JOIN single_matches USING (gw, team)
WHERE mult > 0 GROUP BY venue, difficulty
