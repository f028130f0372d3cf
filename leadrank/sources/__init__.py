"""Readers and writers: Parquet tables, CSV, JSON, JDBC and the shared scratch directory."""
