"""Models trained on past gameweeks: forecasts, ratings, recommendations and playing styles."""
