WITH lines AS (
    SELECT ent_id, gw, sum(if(mult > 0, points, 0)) AS fielded,
           list_sum(list(points ORDER BY points DESC)[1:count(*) FILTER (mult > 0)]) AS best
    FROM picks JOIN players ON id = el_id
    WHERE mult >= 0 AND element_type IS NOT NULL
    GROUP BY ent_id, gw, element_type),
weeks AS (
    SELECT ent_id, sum(fielded) AS fielded, coalesce(sum(best), 0) AS best
    FROM lines GROUP BY ent_id, gw)
SELECT ent_id, count(*) AS gameweeks, count(*) FILTER (best = fielded) AS perfect_gameweeks,
       sum(fielded)::BIGINT AS fielded_points, sum(best)::BIGINT AS best_points,
       sum(best - fielded)::BIGINT AS points_lost
FROM weeks GROUP BY ent_id
