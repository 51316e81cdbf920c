SELECT s.gw, s.ent_id, fetch_id, active_chip, cost, count(el_id)::INTEGER AS players
FROM $newest_squads s LEFT JOIN $document_picks USING (fetch_id)
GROUP BY ALL
