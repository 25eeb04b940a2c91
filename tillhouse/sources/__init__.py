"""Readers and writers for Parquet, CSV, workbooks, JDBC, the catalog and shared scratch space."""
