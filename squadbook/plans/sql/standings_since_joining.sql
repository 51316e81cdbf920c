SELECT league_id, ent_id, joined_gw, count(*) AS gameweeks, sum(score)::BIGINT AS total,
       rank() OVER (league ORDER BY sum(score) DESC) AS place,
       (max(sum(score)) OVER league - sum(score))::BIGINT AS leader
FROM (SELECT league_id, ent_id, min(coalesce(joined_gw, 1)) AS joined_gw
      FROM league_members GROUP BY league_id, ent_id)
JOIN $weekly_scores USING (ent_id)
WHERE gw >= joined_gw
GROUP BY league_id, ent_id, joined_gw
WINDOW league AS (PARTITION BY league_id)
