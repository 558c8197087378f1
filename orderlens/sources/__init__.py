"""Readers and writers for the marketplace tables: declared schemas, Parquet, CSV and the persisted fact table."""
