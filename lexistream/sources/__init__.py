"""Readers and writers: the project's Parquet tables, JSON feeds and file logs."""
