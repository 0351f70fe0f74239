"""Readers and writers: input tables, CSV extracts, raw CSV files and the Parquet store."""
