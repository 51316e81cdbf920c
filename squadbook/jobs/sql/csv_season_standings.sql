SELECT nullif(COLUMNS(* EXCLUDE (value))::VARCHAR, ''),
       replace(value::DECIMAL(18, 1)::VARCHAR, '.', ',') AS value
FROM $season_standings
