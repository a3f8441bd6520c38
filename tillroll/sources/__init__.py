"""Readers and writers: Parquet tables, raw CSV exports and stored results."""
