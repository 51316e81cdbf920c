-- The standings of every gameweek.
SELECT name, club, gw, total,
       coalesce(lag(total) OVER (week ORDER BY total DESC NULLS LAST, name, club NULLS FIRST)
           - total, 0) AS next,
       max(total) OVER week - total AS leader, transfers, capt AS captain, bench, value
FROM $save_standings
WINDOW week AS (PARTITION BY gw)
