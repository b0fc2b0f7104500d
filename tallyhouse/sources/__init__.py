"""Readers and writers for files, Parquet layers and databases."""
