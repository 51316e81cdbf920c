"""Sources and sinks for league data: feeds, data folders, the store and CSV files."""
