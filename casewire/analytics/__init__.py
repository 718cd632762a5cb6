"""Analytical queries. Functions take and return DataFrames and do not maintain any tables."""
