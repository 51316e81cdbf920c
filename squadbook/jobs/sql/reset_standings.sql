WITH stat AS $save_standings
SELECT 'saved' AS stage, count(*) AS row_count, count(DISTINCT gw) AS gameweeks
FROM stat WHERE gw IN (14, 15)
UNION ALL SELECT 'reset', 0, 0
UNION ALL SELECT 'saved_again', count(*), count(DISTINCT gw) FROM stat WHERE gw = 16
