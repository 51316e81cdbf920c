WITH expected AS (
    SELECT unnest((SELECT list(DISTINCT gw) FROM entry_feed)) AS gw, id AS ent_id FROM managers)
SELECT gw, ent_id, count(DISTINCT fetch_id) AS attempts,
       max(fetched_at) AT TIME ZONE 'UTC' AS last_attempt
FROM (FROM expected EXCEPT SELECT gw, ent_id FROM $squad_documents)
LEFT JOIN entry_feed USING (gw, ent_id)
GROUP BY gw, ent_id
