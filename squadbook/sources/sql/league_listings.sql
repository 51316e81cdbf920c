-- Every mention of a manager on a well-formed league page, each page once.
SELECT league_id, fetch_id, fetched_at, position::INTEGER AS position, entry AS ent_id,
       entry_name AS club, concat_ws(' ', player_first_name, player_last_name) AS name
FROM (
    SELECT *, generate_subscripts(results, 1) - 1 AS position, unnest(results, recursive := true)
    FROM (
        SELECT DISTINCT *, from_json(CASE WHEN json_valid(body) THEN body END, '{
            "new_entries": {"results": [{
                "entry": "BIGINT", "entry_name": "VARCHAR",
                "player_first_name": "VARCHAR", "player_last_name": "VARCHAR"}]}}'
            ).new_entries.results AS results
        FROM league_feed))
WHERE entry IS NOT NULL
