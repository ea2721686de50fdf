"""Readers for the input tables, saved responses, CSV files and Parquet directories."""
