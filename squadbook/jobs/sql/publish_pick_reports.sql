WITH loading(gw) AS (VALUES (17)),
picks AS $picks_after_load,
reports AS (
    SELECT 1 AS part, 'means' AS report, dimension, label, mean_points AS measure FROM $points_means
    UNION ALL
    SELECT 2, 'season_counts', * FROM $pick_counts_season
    UNION ALL
    SELECT 3, 'gameweek_counts', *
    FROM (WITH picks AS (FROM picks WHERE gw = 17) FROM $pick_counts_season))
SELECT row_number() OVER (
           ORDER BY part, list_position(['web_name', 'element_type', 'team', 'against'], dimension),
                    measure DESC, label)::INTEGER AS line_no,
       report, dimension,
       row_number() OVER (
           PARTITION BY report, dimension ORDER BY measure DESC, label)::INTEGER AS place,
       label, measure
FROM reports
