SELECT pick.ent_id, pick.gw, manager.name, manager.club, pick.mult, pick.points,
       weekly.value, weekly.against, player.web_name, player.team, player.element_type
FROM picks AS pick
JOIN players AS player ON player.id = pick.el_id
JOIN player_attributes AS weekly ON (weekly.gw, weekly.id) = (pick.gw, pick.el_id)
JOIN managers AS manager ON manager.id = pick.ent_id
