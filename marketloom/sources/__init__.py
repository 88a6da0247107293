"""Data sources and sinks: explicit schemas, Parquet tables, CSV files and scratch storage."""
