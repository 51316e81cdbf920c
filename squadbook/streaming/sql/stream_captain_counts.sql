SELECT gw, el_id, count(*) AS owners, count(*) FILTER (mult >= 2) AS captains
FROM $newest_picks GROUP BY gw, el_id
