-- Every player in a manager's squad of gw or the week before, where both squads exist and the
-- player has attributes in both weeks.
WITH sightings AS (
    SELECT gw, ent_id, el_id, true AS is_current FROM picks
    UNION ALL SELECT gw + 1, ent_id, el_id, false FROM picks)
SELECT gw, ent_id, el_id,
       CASE WHEN count(*) = 2 THEN 'kept' WHEN bool_or(is_current) THEN 'bought' ELSE 'sold' END
           AS move
FROM sightings
WHERE (gw, ent_id) IN (SELECT (gw, ent_id) FROM picks)
  AND (gw - 1, ent_id) IN (SELECT (gw, ent_id) FROM picks)
  AND (gw, el_id) IN (SELECT (gw, id) FROM player_attributes)
  AND (gw - 1, el_id) IN (SELECT (gw, id) FROM player_attributes)
GROUP BY gw, ent_id, el_id
