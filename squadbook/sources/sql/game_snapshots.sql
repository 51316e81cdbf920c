-- The three lists of every game snapshot, each snapshot once; null where a list is unusable.
SELECT fetch_id, gw, fetched_at, doc.teams, doc.element_types, doc.elements
FROM (
    SELECT DISTINCT *, from_json(CASE WHEN json_valid(body) THEN body END, '{
        "teams": [{"id": "BIGINT", "name": "VARCHAR"}],
        "element_types": [{"id": "BIGINT", "singular_name": "VARCHAR"}],
        "elements": [{
            "id": "BIGINT", "web_name": "VARCHAR", "team": "BIGINT", "element_type": "BIGINT",
            "event_points": "INTEGER", "now_cost": "INTEGER",
            "ict_index": "VARCHAR", "form": "VARCHAR", "ep_next": "VARCHAR"}]}') AS doc
    FROM bootstrap_feed)
