"""Readers: stored Parquet tables, landed price CSV files and text files."""
