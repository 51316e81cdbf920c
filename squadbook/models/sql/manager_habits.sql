-- The four features that playing styles are learned from.
SELECT ent_id, gross / gameweeks AS gross_rate, bench / gameweeks AS bench_rate,
       players / gameweeks AS player_rate, coalesce(cost, 0) / gameweeks AS cost_rate
FROM (
    SELECT ent_id, count(DISTINCT gw) AS gameweeks, sum(if(mult > 0, mult * points, 0)) AS gross,
           sum(if(mult = 0, points, 0)) AS bench, count(DISTINCT el_id) AS players
    FROM picks GROUP BY ent_id)
LEFT JOIN (SELECT id AS ent_id, sum(cost) AS cost FROM transfer_history GROUP BY id) USING (ent_id)
