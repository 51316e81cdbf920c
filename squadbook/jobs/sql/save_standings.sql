SELECT name, club, gw, (sum(mult * points) FILTER (mult > 0) - sum(cost))::BIGINT AS total,
       sum(cost)::BIGINT AS transfers, (sum(mult * points) FILTER (mult >= 2))::BIGINT AS capt,
       (sum(points) FILTER (mult = 0))::BIGINT AS bench, sum(value)::DOUBLE AS value
FROM $standings_ledger GROUP BY name, club, gw
