-- The newest usable document of each gameweek and manager.
SELECT * FROM $squad_documents
QUALIFY row_number() OVER (PARTITION BY gw, ent_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
