SELECT ent_id, count(*) AS pick_count, sum(mult * points)::BIGINT AS gross,
       avg(ownership) AS mean_ownership, count(*) FILTER (ownership < 0.05) AS differential_picks,
       sum(if(ownership < 0.05, mult * points, 0))::BIGINT AS differential_points
FROM picks JOIN $player_ownership USING (gw, el_id)
WHERE mult > 0 GROUP BY ent_id
