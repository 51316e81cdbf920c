WITH market AS (
    SELECT id, element_type, value, xpts FROM players JOIN player_attributes USING (id)
    WHERE gw = 16),
owned AS (SELECT ent_id, el_id FROM picks WHERE gw = 16)
SELECT ent_id, sell.id AS sell_id, buy.id AS buy_id, round(buy.xpts - sell.xpts, 6) AS gain,
       (sell.value - buy.value)::DECIMAL(7, 1) AS saving
FROM owned
JOIN market sell ON sell.id = el_id
JOIN market buy
    ON buy.element_type = sell.element_type AND buy.value <= sell.value AND buy.xpts > sell.xpts
WHERE NOT EXISTS (FROM owned o WHERE o.ent_id = owned.ent_id AND o.el_id = buy.id)
QUALIFY row_number() OVER (PARTITION BY ent_id ORDER BY gain DESC, sell_id, buy_id) = 1
