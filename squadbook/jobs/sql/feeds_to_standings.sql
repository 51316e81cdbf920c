-- Each level hides the tables of the one around it: first with no rows, then as loaded.
WITH loading AS (SELECT DISTINCT gw FROM entry_feed),
current_week AS (SELECT max(gw) AS gw FROM entry_feed),
managers AS (FROM managers LIMIT 0),
players AS (FROM players LIMIT 0),
fixtures AS (FROM fixtures LIMIT 0),
player_attributes AS (FROM player_attributes LIMIT 0),
picks AS (FROM picks LIMIT 0),
transfer_history AS (FROM transfer_history LIMIT 0)
FROM (
    WITH managers AS $load_managers,
    players AS $load_players,
    fixtures AS $load_fixtures,
    player_attributes AS $attributes_after_load,
    picks AS $picks_after_load,
    transfer_history AS $costs_after_load
    FROM $season_table)
