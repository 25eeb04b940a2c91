"""Gold data marts for BI tools.

Spark counts distinct invoices by first adding the invoice to the grouping key, so skewed keys such
as the home country or a marketplace customer are distributed across all tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull

from tillhouse.functions.invoices import spend_segment
from tillhouse.functions.times import month_start
from tillhouse.schemas import CUSTOMER_METRICS


def sales_summary(silver: DataFrame) -> DataFrame:
    """Compute order count, revenue and average order value per country and month."""
    return (
        silver.where(isnotnull("InvoiceDate"))
        .groupBy("Country", month_start("InvoiceDate").alias("Month"))
        .agg(*_order_aggregates("TotalOrders", "Revenue"))
        .withColumn("AverageOrderValue", col("Revenue") / col("TotalOrders"))
    )


def customer_metrics(silver: DataFrame) -> DataFrame:
    """Compute order count, spend, average order value and last purchase per customer and country."""
    last_purchase = F.max("InvoiceDate").alias("LastPurchaseDate")
    return (
        silver.groupBy("CustomerID", "Country")
        .agg(*_order_aggregates("PurchaseFrequency", "TotalSpend"), last_purchase)
        .withColumn("AvgOrderValue", col("TotalSpend") / col("PurchaseFrequency"))
        .select(*CUSTOMER_METRICS)
    )


def customer_segments(silver: DataFrame) -> DataFrame:
    """Compute order count, spend and value segment per customer, across countries."""
    return (
        silver.groupBy("CustomerID")
        .agg(*_order_aggregates("PurchaseFrequency", "TotalSpend"))
        .withColumn("CustomerSegment", spend_segment("TotalSpend"))
    )


def customer_orders(silver: DataFrame) -> DataFrame:
    """Pre-aggregate by invoice, customer and country. Produces the same customer marts as silver."""
    aggs = [
        F.sum("TotalAmount").alias("TotalAmount"),
        F.max("InvoiceDate").alias("InvoiceDate"),
    ]
    return silver.groupBy("InvoiceNo", "CustomerID", "Country").agg(*aggs)


def monthly_products(silver: DataFrame) -> DataFrame:
    """Return distinct product versions per month. Produces the same product dimension as silver."""
    month = month_start("InvoiceDate").alias("Month")
    return silver.select("StockCode", "Description", "UnitPrice", month).distinct()


MARTS = {"sales_summary": sales_summary, "customer_metrics": customer_metrics}


def _order_aggregates(count_alias: str, sum_alias: str) -> list[Column]:
    return [
        count_distinct("InvoiceNo").alias(count_alias),
        F.sum("TotalAmount").alias(sum_alias),
    ]
