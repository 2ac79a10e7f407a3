"""Readers and writers: Parquet tables, partner CSV exports, dashboard CSV exports."""
