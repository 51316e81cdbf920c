WITH loading(gw) AS (VALUES (16)),
new_attributes AS $attributes_after_load,
new_picks AS (WITH player_attributes AS (FROM new_attributes) FROM $picks_after_load),
squads AS (
    SELECT ent_id, count(*) AS pick_count, sum(mult * points) FILTER (mult > 0) AS gross,
           sum(value) AS value
    FROM new_picks p JOIN new_attributes a ON a.gw = p.gw AND a.id = p.el_id
    WHERE p.gw = 16 GROUP BY ent_id),
costs AS (SELECT id AS ent_id, cost FROM $costs_after_load WHERE gw = 16)
SELECT ent_id, coalesce(pick_count, 0) AS pick_count, gross::BIGINT AS gross,
       value::DOUBLE AS value, cost
FROM squads FULL JOIN costs USING (ent_id)
