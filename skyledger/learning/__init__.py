"""Models trained on the feeds: flight risk, traffic forecasts, flight phases and approach paths."""
