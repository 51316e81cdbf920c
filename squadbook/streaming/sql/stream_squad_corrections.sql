WITH lineups AS (
    SELECT fetch_id, list(el_id) AS fielded, min(el_id) FILTER (mult >= 2) AS captain
    FROM $document_picks WHERE mult > 0 GROUP BY fetch_id),
versions AS (
    SELECT *, {'fielded': coalesce(fielded, []), 'captain': captain, 'cost': cost} AS content
    FROM $squad_documents LEFT JOIN lineups USING (fetch_id)),
ends AS (
    SELECT gw, ent_id, first(content ORDER BY fetched_at, fetch_id) AS oldest,
           last(content ORDER BY fetched_at, fetch_id) AS newest
    FROM versions GROUP BY gw, ent_id)
SELECT gw, ent_id, (len(newest.fielded) - common)::INTEGER AS players_in,
       (len(oldest.fielded) - common)::INTEGER AS players_out,
       oldest.captain AS old_captain, newest.captain AS new_captain,
       oldest.cost AS old_cost, newest.cost AS new_cost
FROM (SELECT *, len(list_intersect(oldest.fielded, newest.fielded)) AS common FROM ends)
WHERE players_in > 0 OR players_out > 0
   OR old_captain IS DISTINCT FROM new_captain OR old_cost IS DISTINCT FROM new_cost
