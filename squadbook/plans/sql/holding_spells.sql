-- Picks belong to one spell if the player was seen gone equally often before them.
WITH gone AS (
    SELECT ent_id, el_id, gw
    FROM (SELECT DISTINCT ent_id, el_id FROM picks)
    JOIN (SELECT DISTINCT ent_id, gw FROM picks) USING (ent_id)
    JOIN (SELECT gw, id AS el_id FROM player_attributes) USING (gw, el_id)
    EXCEPT SELECT ent_id, el_id, gw FROM picks),
numbered AS (
    SELECT *, (
        SELECT count(*) FROM gone g
        WHERE g.ent_id = p.ent_id AND g.el_id = p.el_id AND g.gw < p.gw) AS absences
    FROM picks p)
SELECT ent_id, el_id, min(gw) AS first_gw, max(gw) AS last_gw, count(*) AS gameweeks,
       count(*) FILTER (mult > 0) AS starts,
       sum(if(mult > 0, mult * points, 0))::BIGINT AS points_earned
FROM numbered GROUP BY ent_id, el_id, absences
