"""Data quality checks for the CSV exports, lake layers and star schema, reported as DataFrames."""
