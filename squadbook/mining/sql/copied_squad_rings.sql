WITH ties AS (
    SELECT ent_id, (gw, players) AS tie FROM $whole_squads
    WHERE len(players) >= 8
    QUALIFY count(*) OVER (PARTITION BY gw, players) > 1)
SELECT ent_id, lowest AS ring_id, count(*) OVER (PARTITION BY lowest) AS ring_size,
       count(*) AS shared_gameweeks
FROM ties JOIN $lowest_linked USING (ent_id)
GROUP BY ent_id, lowest
