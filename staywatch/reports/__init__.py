"""Read-only reports on data, models and drift. Each takes DataFrames and returns a DataFrame."""
