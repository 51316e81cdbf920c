WITH picks AS (FROM picks WHERE gw = 15)
SELECT * FROM $pick_counts_season
