-- Gross points less the penalty, for gameweeks with active picks and a known penalty.
SELECT p.gw, ent_id, (sum(mult * points) - cost)::BIGINT AS score, cost
FROM picks p JOIN transfer_history h ON h.gw = p.gw AND h.id = p.ent_id
WHERE mult > 0 AND cost IS NOT NULL
GROUP BY p.gw, ent_id, cost
