SELECT m.gw, ent_id,
       coalesce(string_agg(el_id, ',' ORDER BY el_id) FILTER (move = 'bought'), '') AS transfers_in,
       coalesce(string_agg(el_id, ',' ORDER BY el_id) FILTER (move = 'sold'), '') AS transfers_out,
       cost
FROM $squad_moves m LEFT JOIN transfer_history h ON h.gw = m.gw AND h.id = m.ent_id
WHERE move <> 'kept'
GROUP BY m.gw, ent_id, cost
