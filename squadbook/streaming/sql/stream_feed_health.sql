SELECT gw, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS hour_start,
       count(DISTINCT fetch_id) AS requests, count(DISTINCT ent_id) AS managers,
       count(DISTINCT fetch_id) FILTER (usable IS NULL) AS failed
FROM entry_feed LEFT JOIN (SELECT fetch_id, true AS usable FROM $squad_documents) USING (fetch_id)
GROUP BY gw, hour_start
