SELECT m.*, bought - sold AS net, (a.value - earlier.value)::DECIMAL(7, 1) AS price_change,
       earlier.event_points AS points_before, a.event_points AS points_after
FROM (
    SELECT gw, el_id, count(*) FILTER (move = 'bought') AS bought,
           count(*) FILTER (move = 'sold') AS sold, count(*) FILTER (move = 'kept') AS kept
    FROM $squad_moves GROUP BY gw, el_id) m
JOIN player_attributes a ON a.gw = m.gw AND a.id = m.el_id
JOIN player_attributes earlier ON earlier.gw = m.gw - 1 AND earlier.id = m.el_id
