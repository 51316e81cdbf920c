-- The season standings, valuing squads in the gameweek of a caller's table "current_week".
SELECT name, club, total,
       coalesce(lag(total) OVER (ORDER BY total DESC NULLS LAST, name, club NULLS FIRST) - total, 0)
           AS next,
       max(total) OVER () - total AS leader, transfers, captain, bench, value
FROM (
    SELECT name, club, (sum(mult * points) FILTER (mult > 0) - sum(cost))::BIGINT AS total,
           sum(cost)::BIGINT AS transfers,
           (sum(mult * points) FILTER (mult >= 2))::BIGINT AS captain,
           (sum(points) FILTER (mult = 0))::BIGINT AS bench,
           (sum(value) FILTER (gw = (SELECT gw FROM current_week)))::DOUBLE AS value
    FROM $standings_ledger GROUP BY name, club)
