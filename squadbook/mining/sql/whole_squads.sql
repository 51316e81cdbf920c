-- Each gameweek's and manager's players in ascending order.
SELECT gw, ent_id, list(el_id ORDER BY el_id) AS players FROM picks GROUP BY gw, ent_id
