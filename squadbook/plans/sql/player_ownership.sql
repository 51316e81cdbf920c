SELECT gw, el_id, count(*) AS owners, count(*) FILTER (mult > 0) AS starters,
       count(*) FILTER (mult = 0) AS benched, count(*) FILTER (mult >= 2) AS captains,
       count(*) / field AS ownership, sum(if(mult > 0, mult, 0)) / field AS effective_ownership
FROM picks JOIN (SELECT gw, count(DISTINCT ent_id) AS field FROM picks GROUP BY gw) USING (gw)
GROUP BY gw, el_id, field
