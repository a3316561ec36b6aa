"""Readers and writers for Parquet tables, CSV and JSON in files or columns, and stored tables."""
