-- The first item for each player in every usable squad document.
SELECT fetch_id, gw, ent_id, element AS el_id, multiplier AS mult
FROM $document_items
WHERE element IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fetch_id, element ORDER BY pick_no) = 1
