WITH scored AS $weekly_scores,
totals AS (
    SELECT week.gw, ent_id, sum(score)::BIGINT AS total
    FROM (SELECT DISTINCT gw FROM scored) week JOIN scored ON scored.gw <= week.gw
    GROUP BY week.gw, ent_id),
placed AS (
    SELECT *, rank() OVER (PARTITION BY gw ORDER BY total DESC) AS place,
           max(total) OVER (PARTITION BY gw) - total AS leader
    FROM totals)
SELECT *, lag(place) OVER (PARTITION BY ent_id ORDER BY gw) - place AS climb FROM placed
