WITH calls AS (
    SELECT *, (max(points) OVER squad - points) * (mult - 1) AS loss
    FROM picks WHERE mult > 0
    WINDOW squad AS (PARTITION BY gw, ent_id)
    QUALIFY mult >= 2 AND count(*) FILTER (mult >= 2) OVER squad = 1)
SELECT ent_id, count(*) AS gameweeks, count(*) FILTER (loss = 0) AS perfect_calls,
       sum(mult * points)::BIGINT AS captain_points, sum(loss)::BIGINT AS points_lost,
       first(gw ORDER BY loss DESC, gw) FILTER (loss > 0) AS worst_gw
FROM calls GROUP BY ent_id
