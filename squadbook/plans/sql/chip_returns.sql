WITH earned AS (
    SELECT fetch_id, sum(mult * event_points) AS gross
    FROM $newest_picks p JOIN player_attributes a ON a.gw = p.gw AND a.id = p.el_id
    WHERE mult > 0 GROUP BY fetch_id)
SELECT gw, active_chip, count(*) AS squads, avg(coalesce(gross, 0)) AS mean_gross,
       max(coalesce(gross, 0))::BIGINT AS best_gross, avg(cost) AS mean_cost
FROM $newest_squads LEFT JOIN earned USING (fetch_id)
WHERE ent_id IN (SELECT id FROM managers) AND gw IN (SELECT gw FROM player_attributes)
GROUP BY gw, active_chip
