"""Data sources for readings: Parquet datasets, CSV extracts and the data generator."""
