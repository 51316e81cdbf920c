SELECT league_id, fetch_id, position, ent_id, club, name FROM $league_listings
