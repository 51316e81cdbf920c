SELECT *, lag(place) OVER (PARTITION BY league_id, ent_id ORDER BY gw) - place AS climb
FROM (
    SELECT league_id, gw, ent_id, total, rank() OVER (field ORDER BY total DESC) AS place,
           max(total) OVER field - total AS leader
    FROM $league_members JOIN $rank_history USING (ent_id)
    WINDOW field AS (PARTITION BY league_id, gw))
