"""Batch analyses of historical data. Each takes a DataFrame of typed events and returns a DataFrame."""
