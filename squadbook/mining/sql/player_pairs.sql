WITH owned AS (SELECT *, count(*) OVER (PARTITION BY el_id) AS squads FROM picks)
SELECT a.el_id AS el_a, b.el_id AS el_b, count(*) AS together,
       a.squads AS squads_a, b.squads AS squads_b,
       count(*) * (SELECT count(*) FROM $whole_squads) / (a.squads * b.squads) AS lift
FROM owned a JOIN owned b ON a.gw = b.gw AND a.ent_id = b.ent_id AND a.el_id < b.el_id
GROUP BY el_a, el_b, squads_a, squads_b
