WITH lists AS (
    SELECT gw, elements FROM $game_snapshots WHERE elements IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gw ORDER BY fetched_at DESC, fetch_id DESC) = 1),
points AS (
    SELECT gw, id AS el_id, event_points
    FROM (
        SELECT gw, generate_subscripts(elements, 1) AS position, unnest(elements, recursive := true)
        FROM lists)
    QUALIFY row_number() OVER (PARTITION BY gw, id ORDER BY position) = 1),
sums AS (
    SELECT fetch_id, sum(mult * event_points) FILTER (mult > 0) AS gross,
           sum(event_points) FILTER (mult = 0) AS bench
    FROM $newest_picks JOIN points USING (gw, el_id) GROUP BY fetch_id)
SELECT gw, ent_id, coalesce(gross, 0)::BIGINT AS gross, coalesce(bench, 0)::BIGINT AS bench,
       (coalesce(gross, 0) - cost)::BIGINT AS total
FROM $newest_squads LEFT JOIN sums USING (fetch_id)
