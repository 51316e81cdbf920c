SELECT ent_id, count(*) AS pick_count, sum(mult * xpts) AS expected_points,
       sum(mult * points)::BIGINT AS actual_points,
       if(expected_points > 0, actual_points / expected_points, NULL) AS luck,
       count(*) FILTER (points > xpts) AS beaten
FROM picks p JOIN player_attributes a ON a.gw = p.gw - 1 AND a.id = p.el_id
WHERE mult > 0 GROUP BY ent_id
