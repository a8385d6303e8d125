"""Readers and writers for CSV, Parquet and versioned tables, on any Hadoop-compatible file system."""
