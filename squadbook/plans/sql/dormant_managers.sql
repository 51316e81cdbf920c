WITH activity AS (
    SELECT ent_id, first_gw, coalesce(last_move, first_gw) AS last_active_gw
    FROM (SELECT ent_id, min(gw) AS first_gw FROM picks GROUP BY ent_id)
    LEFT JOIN (
        SELECT ent_id, max(gw) AS last_move FROM $squad_moves WHERE move <> 'kept' GROUP BY ent_id
    ) USING (ent_id))
SELECT ent_id, first_gw, last_active_gw, count(DISTINCT gw) AS idle_gameweeks,
       sum(if(mult > 0, mult * points, 0))::BIGINT AS idle_points
FROM activity JOIN picks USING (ent_id)
WHERE gw > last_active_gw
GROUP BY ent_id, first_gw, last_active_gw
HAVING idle_gameweeks >= 5
