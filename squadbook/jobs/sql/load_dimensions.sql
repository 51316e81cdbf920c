WITH before_load AS (
    SELECT 'teams' AS table_name, to_json(t)::VARCHAR AS content FROM teams t
    UNION ALL SELECT 'fixtures', to_json(t)::VARCHAR FROM fixtures t
    UNION ALL SELECT 'players', to_json(t)::VARCHAR FROM players t
    UNION ALL SELECT 'positions', to_json(t)::VARCHAR FROM positions t),
after_load AS (
    SELECT 'teams' AS table_name, to_json(t)::VARCHAR AS content FROM $load_teams t
    UNION ALL SELECT 'fixtures', to_json(t)::VARCHAR FROM $load_fixtures t
    UNION ALL SELECT 'players', to_json(t)::VARCHAR FROM $load_players t
    UNION ALL SELECT 'positions', to_json(t)::VARCHAR FROM $load_positions t),
added AS (FROM after_load EXCEPT ALL FROM before_load),
removed AS (FROM before_load EXCEPT ALL FROM after_load)
SELECT loaded AS table_name,
       (SELECT count(*) FROM before_load WHERE table_name = loaded) AS rows_before,
       (SELECT count(*) FROM after_load WHERE table_name = loaded) AS rows_after,
       (SELECT count(*) FROM added WHERE table_name = loaded) AS rows_added,
       (SELECT count(*) FROM removed WHERE table_name = loaded) AS rows_removed
FROM (VALUES ('teams'), ('fixtures'), ('players'), ('positions')) AS names(loaded)
