SELECT gw, array_to_string(players, ',') AS squad, count(*) AS managers
FROM $whole_squads GROUP BY gw, players
QUALIFY count(*) >= greatest(2, sum(count(*)) OVER (PARTITION BY gw) / 1000)
