WITH ties AS (SELECT ent_id, league_id AS tie FROM $league_members)
SELECT DISTINCT ent_id, lowest AS network_id,
       count(DISTINCT ent_id) OVER (PARTITION BY lowest) AS managers,
       count(DISTINCT tie) OVER (PARTITION BY lowest) AS leagues
FROM ties JOIN $lowest_linked USING (ent_id)
