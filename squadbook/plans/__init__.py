"""Reports: read-only functions that build a DataFrame from the league's tables."""
