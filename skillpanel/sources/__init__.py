"""Readers and writers for Parquet tables, zip archives, TSV files and persisted state."""
