"""Readers and writers: raw tables, CSV exports, JDBC sources and the Parquet lake."""
