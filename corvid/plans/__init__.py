"""Whole jobs: each reads tables from a folder and returns its answer as a DataFrame."""
