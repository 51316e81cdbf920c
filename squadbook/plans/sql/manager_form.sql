WITH judged AS (SELECT *, score > avg(score) OVER (PARTITION BY gw) AS above FROM $weekly_scores),
islands AS (
    SELECT *, gw - row_number() OVER (PARTITION BY ent_id, above ORDER BY gw) AS island FROM judged)
SELECT gw, ent_id, score,
       avg(score) OVER (PARTITION BY ent_id ORDER BY gw RANGE 3 PRECEDING) AS form,
       if(above, row_number() OVER (PARTITION BY ent_id, above, island ORDER BY gw), 0)::INTEGER
           AS streak
FROM islands
