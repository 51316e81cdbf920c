SELECT fetch_id, pick_no::INTEGER AS pick_no, gw, ent_id, element, multiplier, active_chip,
       cost AS event_transfers_cost
FROM $document_items
