WITH newest AS (
    SELECT body FROM fixtures_feed
    WHERE json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'
    ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1)
SELECT unnest(from_json(body, '[{
    "event": "INTEGER", "team_h": "BIGINT", "team_a": "BIGINT",
    "team_h_difficulty": "INTEGER", "team_a_difficulty": "INTEGER"}]'), recursive := true)
FROM newest
UNION ALL BY NAME
SELECT * FROM fixtures WHERE NOT EXISTS (FROM newest)
