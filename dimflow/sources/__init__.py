"""Readers and writers of the warehouse's sources: Parquet and catalog
tables, JDBC, header CSV files, JSON array files and document collections."""
