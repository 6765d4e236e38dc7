"""Readers and writers for raw exports, intermediate CSV files, Parquet tables and SQL databases."""
