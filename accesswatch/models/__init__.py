"""Models trained on historical data. Training uses aggregates, never individual events."""
