WITH loading AS (SELECT DISTINCT gw FROM entry_feed),
new_attributes AS $attributes_after_load,
new_picks AS (WITH player_attributes AS (FROM new_attributes) FROM $picks_after_load),
everything AS (
    SELECT gw, 'attributes' AS source, 0 AS gross, 0 AS cost FROM new_attributes
    UNION ALL SELECT gw, 'picks', if(mult > 0, mult * points, 0), 0 FROM new_picks
    UNION ALL SELECT gw, 'costs', 0, coalesce(cost, 0) FROM $costs_after_load)
SELECT gw, count(*) FILTER (source = 'attributes') AS attribute_rows,
       count(*) FILTER (source = 'picks') AS pick_rows,
       count(*) FILTER (source = 'costs') AS cost_rows,
       sum(gross)::BIGINT AS gross, sum(cost)::BIGINT AS cost
FROM everything GROUP BY gw
