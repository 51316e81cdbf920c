SELECT grouping(gw, team, element_type)::INTEGER AS level, gw, team, element_type,
       count(*) AS pick_count, count(DISTINCT ent_id) AS managers,
       sum(mult * points)::BIGINT AS total_points, avg(mult * points) AS mean_points
FROM $player_info WHERE mult > 0
GROUP BY CUBE (gw, team, element_type)
HAVING count(*) > 0
