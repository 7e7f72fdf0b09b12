"""Readers that turn delivered inputs into typed DataFrames."""
