WITH fielded AS (
    SELECT *, count(DISTINCT ent_id) OVER (PARTITION BY league_id) AS field
    FROM $league_members JOIN picks USING (ent_id) WHERE gw = 15 AND mult > 0)
SELECT league_id,
       (row_number() OVER (PARTITION BY league_id ORDER BY count(*) DESC, el_id))::INTEGER AS place,
       el_id, count(*) AS pick_count, count(*) FILTER (mult >= 2) AS captain_count,
       count(*) / field AS share
FROM fielded GROUP BY league_id, el_id, field
QUALIFY place <= 10
