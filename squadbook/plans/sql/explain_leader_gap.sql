WITH active AS (FROM picks WHERE mult > 0),
pairs AS (
    SELECT league_id, ent_id, leader AS gap,
           first_value(ent_id) OVER (PARTITION BY league_id ORDER BY total DESC, ent_id) AS leader_id
    FROM $standings_by_league)
SELECT league_id, ent_id, leader_id, gap,
       (SELECT count(*) FROM active own JOIN active best USING (gw, el_id)
        WHERE own.ent_id = pairs.ent_id AND best.ent_id = leader_id) AS shared_picks,
       (SELECT coalesce(sum(points), 0)::BIGINT FROM active best
        WHERE best.ent_id = leader_id AND NOT EXISTS (
            FROM active own
            WHERE own.ent_id = pairs.ent_id AND own.gw = best.gw AND own.el_id = best.el_id)
       ) AS missed_points,
       (SELECT coalesce(sum(points), 0)::BIGINT FROM active own
        WHERE own.ent_id = pairs.ent_id AND NOT EXISTS (
            FROM active best
            WHERE best.ent_id = leader_id AND own.gw = best.gw AND own.el_id = best.el_id)
       ) AS gained_points,
       ((SELECT sum((mult - 1) * points) FROM active WHERE active.ent_id = leader_id)
        - (SELECT sum((mult - 1) * points) FROM active WHERE active.ent_id = pairs.ent_id)
       )::BIGINT AS captain_gap,
       ((SELECT sum(cost) FROM transfer_history WHERE id = ent_id)
        - (SELECT sum(cost) FROM transfer_history WHERE id = leader_id))::BIGINT AS penalty_gap
FROM pairs
WHERE ent_id <> leader_id
