-- player_attributes after refreshing the gameweeks in a table "loading" that the caller defines.
WITH lists AS (
    SELECT gw, elements FROM $game_snapshots
    WHERE elements IS NOT NULL AND gw IN (SELECT gw FROM loading)
    QUALIFY row_number() OVER (PARTITION BY gw ORDER BY fetched_at DESC, fetch_id DESC) = 1),
listed AS (
    SELECT gw, id, event_points, now_cost, try_cast(ict_index AS DOUBLE) AS ict,
           try_cast(form AS DOUBLE) AS form, try_cast(ep_next AS DOUBLE) AS xpts
    FROM (
        SELECT gw, generate_subscripts(elements, 1) AS position, unnest(elements, recursive := true)
        FROM lists)
    QUALIFY row_number() OVER (PARTITION BY gw, id ORDER BY position) = 1),
opponents AS (
    SELECT gw, team, min(against) AS against FROM $match_sides
    WHERE against IS NOT NULL GROUP BY gw, team)
SELECT gw, id, coalesce(event_points, 0) AS event_points,
       if(isfinite(ict), ict, 0) AS ict, if(isfinite(form), form, 0) AS form,
       (coalesce(now_cost, 0) * 0.1)::DECIMAL(6, 1) AS value,
       if(isfinite(xpts), xpts, 0) AS xpts, against
FROM listed JOIN players USING (id) JOIN opponents USING (gw, team)
UNION ALL BY NAME
SELECT * FROM player_attributes WHERE gw NOT IN (SELECT gw FROM lists)
