-- Every item of every usable squad document, with its place in the list.
SELECT * EXCLUDE (picks), generate_subscripts(picks, 1) AS pick_no, unnest(picks, recursive := true)
FROM $squad_documents
