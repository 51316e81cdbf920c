SELECT *, rank() OVER (ORDER BY points DESC) AS place, max(points) OVER () - points AS leader
FROM (
    SELECT league_id, first(ent_id ORDER BY total DESC, ent_id) AS best_manager,
           list_sum(list(total ORDER BY total DESC)[1:5])::BIGINT AS points
    FROM $league_members JOIN $season_totals USING (ent_id)
    GROUP BY league_id HAVING count(*) >= 5)
