WITH priced AS (
    SELECT p.*, value FROM picks p JOIN player_attributes a ON a.gw = p.gw AND a.id = p.el_id),
squads AS (
    SELECT p.gw, p.ent_id, sum(p.value) AS value, sum(if(p.mult = 0, p.value, 0)) AS bench_value,
           coalesce(sum(p.value - earlier.value), 0) AS price_gain
    FROM priced p LEFT JOIN priced earlier
        ON earlier.gw = p.gw - 1 AND earlier.ent_id = p.ent_id AND earlier.el_id = p.el_id
    GROUP BY p.gw, p.ent_id)
SELECT s.gw, s.ent_id, s.value::DECIMAL(18, 1) AS value,
       s.bench_value::DECIMAL(18, 1) AS bench_value,
       (s.value - earlier.value)::DECIMAL(18, 1) AS value_change,
       if(earlier.gw IS NOT NULL, s.price_gain, NULL)::DECIMAL(18, 1) AS price_gain
FROM squads s LEFT JOIN squads earlier ON earlier.gw = s.gw - 1 AND earlier.ent_id = s.ent_id
