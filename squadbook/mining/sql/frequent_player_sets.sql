WITH RECURSIVE everyone AS (SELECT count(*) AS squads FROM $whole_squads),
holdings(gw, ent_id, players) AS (
    SELECT gw, ent_id, [el_id] FROM picks
    UNION ALL
    SELECT gw, ent_id, list_append(players, el_id) AS grown
    FROM holdings JOIN picks USING (gw, ent_id)
    WHERE el_id > players[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT greatest(20, squads / 200) FROM everyone))
SELECT array_to_string(players, ',') AS player_set, len(players)::INTEGER AS set_size,
       count(*) AS squads, count(*) / (SELECT squads FROM everyone) AS support
FROM holdings WHERE len(players) >= 2 GROUP BY players
