WITH loading(gw) AS (VALUES (16), (17))
SELECT * FROM $picks_after_load
