-- The picks of each gameweek's and manager's newest document.
SELECT * FROM $document_picks WHERE fetch_id IN (SELECT fetch_id FROM $newest_squads)
