"""Readers and writers: Parquet tables, CSV and JSON files, catalog tables."""
