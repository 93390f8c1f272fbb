"""Readers and writers: CSV files and line tables, Parquet tables, JDBC."""
