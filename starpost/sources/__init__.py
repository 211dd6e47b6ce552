"""Readers: parquet tables, raw line files, message topics and post streams."""
