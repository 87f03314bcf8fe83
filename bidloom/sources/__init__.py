"""Readers and writers for files, databases and versioned Parquet tables."""
