SELECT *, if(total IS NOT NULL, rank() OVER (ORDER BY total DESC NULLS LAST), NULL) AS place,
       coalesce(lag(total) OVER (ORDER BY total DESC NULLS LAST, ent_id) - total, 0) AS next,
       max(total) OVER () - total AS leader
FROM (
    SELECT ent_id, name, club, (sum(mult * points) FILTER (mult > 0) - sum(cost))::BIGINT AS total
    FROM $standings_ledger GROUP BY ent_id, name, club)
