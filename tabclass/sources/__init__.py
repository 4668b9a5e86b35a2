"""Readers: Parquet tables, CSV files, and raw CSV lines parsed by a fixed schema."""
