SELECT check_name, key_1, key_2, count(*) AS n
FROM (
    SELECT 'managers' AS check_name, ent_id AS key_1, 0 AS key_2 FROM $league_listings
    UNION ALL SELECT 'picks', fetch_id, element FROM $document_items
    UNION ALL SELECT 'transfer_history', gw, ent_id FROM $squad_documents
    UNION ALL SELECT 'player_attributes', event, unnest([team_h, team_a]) FROM fixtures)
WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL
GROUP BY check_name, key_1, key_2
HAVING n > 1
