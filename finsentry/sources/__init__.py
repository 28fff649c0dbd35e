"""Readers and writers: Parquet tables, CSV exports, JDBC tables and snapshots."""
