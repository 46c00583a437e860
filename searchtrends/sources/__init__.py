"""Readers and writers: Parquet tables, the click CSV export, text lines, the click archive."""
