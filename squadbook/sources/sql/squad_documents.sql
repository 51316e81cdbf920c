-- Every well-formed squad document with a picks list, once.
SELECT fetch_id, gw, ent_id, fetched_at, doc.active_chip,
       doc.entry_history.event_transfers_cost AS cost, doc.picks
FROM (
    SELECT DISTINCT *, from_json(CASE WHEN json_valid(body) THEN body END, '{
        "active_chip": "VARCHAR",
        "entry_history": {"event_transfers_cost": "INTEGER"},
        "picks": [{"element": "BIGINT", "multiplier": "INTEGER"}]}') AS doc
    FROM entry_feed)
WHERE doc.picks IS NOT NULL
