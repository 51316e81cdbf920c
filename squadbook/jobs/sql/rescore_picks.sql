SELECT p.gw, ent_id, count(*) FILTER (points <> event_points) AS picks_changed,
       sum(if(mult > 0, mult * points, 0))::BIGINT AS gross_before,
       sum(if(mult > 0, mult * coalesce(event_points, points), 0))::BIGINT AS gross_after
FROM picks p LEFT JOIN player_attributes a ON a.gw = p.gw AND a.id = p.el_id
GROUP BY p.gw, ent_id
HAVING picks_changed > 0
