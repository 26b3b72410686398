"""Readers and writers for Parquet tables, CSV, JSON, JDBC and sample data."""
