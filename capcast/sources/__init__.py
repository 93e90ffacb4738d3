"""Readers and writers: Parquet tables, landed CSV files, API bodies, JDBC."""
