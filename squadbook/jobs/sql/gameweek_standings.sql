SELECT * FROM $gameweek_tables WHERE gw = 15
