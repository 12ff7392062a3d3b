"""Queries over a table root and the daily jobs, with DuckDB statements of their results."""
