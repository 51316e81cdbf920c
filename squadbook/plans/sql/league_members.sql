-- One row per league and member.
SELECT DISTINCT league_id, ent_id FROM $league_listings
