-- All points less all penalties, for each manager who has both.
SELECT ent_id, (gross - cost)::BIGINT AS total
FROM (SELECT ent_id, sum(mult * points) AS gross FROM picks WHERE mult > 0 GROUP BY ent_id)
JOIN (SELECT id AS ent_id, sum(cost) AS cost FROM transfer_history GROUP BY id) USING (ent_id)
WHERE cost IS NOT NULL
