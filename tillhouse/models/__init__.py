"""Models trained on sales history with Spark MLlib and DataFrame aggregations."""
