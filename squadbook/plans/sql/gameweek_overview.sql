SELECT gw, count(*) AS managers, avg(score) AS mean_score, median(score) AS median_score,
       min(score) AS lowest, max(score) AS highest,
       first(ent_id ORDER BY score DESC, ent_id) AS winner,
       count(*) FILTER (cost > 0) AS penalised, sum(cost)::BIGINT AS penalty_points
FROM $weekly_scores GROUP BY gw
