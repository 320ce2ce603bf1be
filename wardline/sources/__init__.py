"""Readers and writers: Parquet tables, CSV files, versioned snapshots and JDBC databases."""
