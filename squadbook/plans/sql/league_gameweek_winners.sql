SELECT league_id, gw, ent_id, score, count(*) OVER field AS entrants,
       score - nth_value(score, 2) OVER field AS margin
FROM $league_members JOIN $weekly_scores USING (ent_id)
WINDOW field AS (
    PARTITION BY league_id, gw ORDER BY score DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY score = max(score) OVER field
