-- Active picks with names in place of the opponent, team and position ids.
SELECT i.* REPLACE (opponent.name AS against, own.name AS team, role.name AS element_type),
       mult * points AS mult_points
FROM $player_info i
LEFT JOIN teams opponent ON opponent.id = i.against
LEFT JOIN teams own ON own.id = i.team
LEFT JOIN positions role ON role.id = i.element_type
WHERE mult > 0
