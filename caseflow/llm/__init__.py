"""Operators for preparing text, web and embedding tables as training data."""
