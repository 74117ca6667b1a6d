"""Readers and writers: Parquet tables, delimited files and uploaded file bodies."""
