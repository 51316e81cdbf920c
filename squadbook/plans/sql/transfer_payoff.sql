SELECT s.*, coalesce(h.cost, 0) AS cost, points_in - points_out - coalesce(h.cost, 0) AS gain
FROM (
    SELECT m.gw, ent_id, (sum(event_points) FILTER (move = 'bought'))::BIGINT AS points_in,
           (sum(event_points) FILTER (move = 'sold'))::BIGINT AS points_out
    FROM $squad_moves m
    JOIN player_attributes a ON a.id = m.el_id AND a.gw BETWEEN m.gw AND m.gw + 2
    GROUP BY m.gw, ent_id
    HAVING bool_or(move = 'bought') AND bool_or(move = 'sold')) s
LEFT JOIN transfer_history h ON h.gw = s.gw AND h.id = s.ent_id
