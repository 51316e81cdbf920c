SELECT league_id, ent_id, count(*) AS gameweeks, sum(wins)::BIGINT AS wins,
       sum(draws)::BIGINT AS draws, sum(losses)::BIGINT AS losses
FROM (
    SELECT league_id, ent_id,
           rank() OVER (PARTITION BY league_id, gw ORDER BY score) - 1 AS wins,
           count(*) OVER (PARTITION BY league_id, gw, score) - 1 AS draws,
           rank() OVER (PARTITION BY league_id, gw ORDER BY score DESC) - 1 AS losses
    FROM $league_members JOIN $weekly_scores USING (ent_id))
GROUP BY league_id, ent_id
