"""Time series analysis of temperature readings per measurement site."""
