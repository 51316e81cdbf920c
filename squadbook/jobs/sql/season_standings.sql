WITH current_week(gw) AS (VALUES (15))
SELECT * FROM $season_table
