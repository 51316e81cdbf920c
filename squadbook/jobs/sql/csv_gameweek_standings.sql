SELECT nullif(COLUMNS(t.* EXCLUDE (value))::VARCHAR, ''),
       replace(value::DECIMAL(18, 1)::VARCHAR, '.', ',') AS value
FROM $gameweek_tables t JOIN (VALUES (14), (15), (15)) AS runs(logged) ON gw = logged
