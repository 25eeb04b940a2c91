"""Medallion layers: raw lines in bronze, cleaned sales in silver, star schema and marts in gold."""
