"""Readers and writers: Parquet tables, Bronze landing, NDJSON feeds and summary CSV exports."""
