WITH loading(gw) AS (VALUES (17), (18))
SELECT * FROM $attributes_after_load
