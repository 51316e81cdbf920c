WITH responses AS (
    SELECT 'entry_feed' AS feed, fetch_id, fetched_at, body FROM entry_feed
    UNION ALL SELECT 'league_feed', fetch_id, fetched_at, body FROM league_feed
    UNION ALL SELECT 'bootstrap_feed', fetch_id, fetched_at, body FROM bootstrap_feed
    UNION ALL SELECT 'fixtures_feed', fetch_id, fetched_at, body FROM fixtures_feed),
decoded AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM responses)
SELECT feed, fetch_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       CASE WHEN regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            ELSE 'incomplete' END AS reason,
       count(*) AS copies
FROM decoded
WHERE CASE feed
    WHEN 'entry_feed' THEN json_type(doc, '/picks') = 'ARRAY'
    WHEN 'league_feed' THEN json_type(doc, '/new_entries/results') = 'ARRAY'
    WHEN 'fixtures_feed' THEN json_type(doc) = 'ARRAY'
    ELSE json_type(doc, '/teams') = 'ARRAY' AND json_type(doc, '/element_types') = 'ARRAY'
        AND json_type(doc, '/elements') = 'ARRAY' END IS NOT TRUE
GROUP BY ALL
