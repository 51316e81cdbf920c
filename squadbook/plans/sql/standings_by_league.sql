SELECT league_id, ent_id, total, rank() OVER (league ORDER BY total DESC) AS place,
       coalesce(lag(total) OVER (league ORDER BY total DESC, ent_id) - total, 0) AS next,
       max(total) OVER league - total AS leader
FROM $league_members JOIN $season_totals USING (ent_id)
WINDOW league AS (PARTITION BY league_id)
