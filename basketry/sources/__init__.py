"""Readers and writers: Parquet tables, CSV files, snapshots, JDBC, clustered layouts."""
