"""Sales reports: revenue by period, country and order."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    try_divide,
    when,
    year,
)

from tillhouse.functions.columns import stack
from tillhouse.functions.invoices import invoice_type
from tillhouse.functions.numbers import finite, to_cents, total
from tillhouse.functions.times import first_day_of_month, invoice_time
from tillhouse.operators.joins import Lookup, lookup_join
from tillhouse.operators.quantiles import Frequencies
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

ROLLUP_LEVELS = ["invoice_type", "country", "year", "quarter"]
ORDER_VALUE_QUANTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75, "p99": 0.99}

_ROLLUP_COUNTS = {"order_count": "invoice_id", "customer_count": "customer_id"}


def revenue_rollup(star: Mapping[str, DataFrame]) -> DataFrame:
    """Roll up orders, customers and revenue by invoice type, country, year and quarter.

    `depth` is the number of levels a row is grouped by, which distinguishes subtotals from null
    dimension values. Each customer is assigned their minimum country to avoid join fan-out.
    """
    customers = star["dim_customer"].groupBy(col("CustomerID").alias("customer_id"))
    dimensions = {
        "customer_id": customers.agg(F.min("Country").alias("country")),
        "invoice_id": star["dim_invoice"].select("invoice_id", "invoice_type"),
    }
    # The date dimension has only one row per day, so it is small enough to broadcast.
    quarters = broadcast(star["dim_date"].select("date_id", "year", "quarter"))
    fact = star["fact_sales"].join(quarters, "date_id", "left")
    per_order = fact.groupBy(*dimensions, "year", "quarter")
    materialized_orders, *lookups = run_concurrently(
        fact.sparkSession,
        partial(materialize, per_order.agg(F.sum("total_amount").alias("amount"))),
        *[partial(Lookup.of, table) for table in dimensions.values()],
    )
    orders = materialized_orders
    for join_key, lookup in zip(dimensions, lookups):
        orders = lookup_join(orders, lookup, [join_key], keys_from=materialized_orders)
    return _with_subtotals(_aggregate_finest_grain(orders))


def _aggregate_finest_grain(orders: DataFrame) -> DataFrame:
    """Aggregate ID counts and amounts by finest-grain group and first countable depth (`new_from`).

    The groups of each invoice or customer ID are sorted, and the ID is counted again only from the
    first level at which a group differs from the previous one. This makes distinct counts additive
    without replicating orders for each depth. Each window partition holds one row per group,
    regardless of how many orders a customer has.
    """
    id_columns = {metric: col(name) for metric, name in _ROLLUP_COUNTS.items()}
    memberships = (
        orders.select(
            *ROLLUP_LEVELS, "amount", stack(id_columns, "figure", "member", "string")
        )
        .groupBy("figure", "member", *ROLLUP_LEVELS)
        .agg(F.sum("amount").alias("amount"))
    )
    window = Window.partitionBy("figure", "member").orderBy(*ROLLUP_LEVELS)
    changed = [
        ~lag(level).over(window).eqNullSafe(col(level)) for level in ROLLUP_LEVELS
    ]
    is_new = array(row_number().over(window) == 1, *changed)
    return (
        memberships.withColumn("new_from", array_position(is_new, True) - 1)
        .groupBy("figure", "new_from", *ROLLUP_LEVELS)
        .agg(count("member").alias("members"), F.sum("amount").alias("amount"))
    )


def _with_subtotals(finest_grain: DataFrame) -> DataFrame:
    depth, metric = col("depth"), col("figure")
    levels = [
        when(depth > i, col(name)).alias(name) for i, name in enumerate(ROLLUP_LEVELS)
    ]
    new_id_count = when(col("new_from") <= depth, col("members"))
    counts = [
        total(when(metric == name, new_id_count)).alias(name) for name in _ROLLUP_COUNTS
    ]
    revenue = F.sum(when(metric == "order_count", col("amount"))).alias("revenue")
    depths = explode(sequence(lit(0), lit(len(ROLLUP_LEVELS))))
    return (
        finest_grain.withColumn("depth", depths)
        .groupBy(depth, *levels)
        .agg(*counts, revenue)
    )


def monthly_growth(silver: DataFrame) -> DataFrame:
    """Compute each country's monthly revenue, MoM and YoY ratios, and year-to-date total.

    Missing months between a country's first and last sale are filled with zero. The windows run
    over one row per country and month.
    """
    month = col("month_start")
    revenue = col("revenue")
    country_window = Window.partitionBy("country").orderBy(month)
    monthly_revenue = (
        silver.where(isnotnull("InvoiceDate"))
        .groupBy("Country", first_day_of_month("InvoiceDate"))
        .agg(F.sum("TotalAmount"))
        .toDF("country", "month_start", "revenue")
        .withColumn("gap_end", add_months(lead(month).over(country_window), -1))
    )
    month_range = sequence(month, coalesce("gap_end", month), expr("INTERVAL 1 MONTH"))
    gap_filled = monthly_revenue.select(
        "country", "revenue", posexplode(month_range)
    ).select(
        "country",
        col("col").alias("month_start"),
        when(col("pos") == 0, revenue).otherwise(0.0).alias("revenue"),
    )
    ytd_window = Window.partitionBy("country", year(month)).orderBy(month)
    return gap_filled.select(
        "*",
        try_divide(revenue, lag(revenue, 1).over(country_window)).alias("month_ratio"),
        try_divide(revenue, lag(revenue, 12).over(country_window)).alias("year_ratio"),
        F.sum(revenue).over(ytd_window).alias("year_to_date"),
    )


def order_value_distribution(silver: DataFrame) -> DataFrame:
    """Compute the count, mean, min, max and exact quantiles of order values per country."""
    orders = silver.groupBy("InvoiceNo", "Country").agg(
        F.sum("TotalAmount").alias("value")
    )
    # Materialize the sums: they become shuffle keys, and floating-point sums can differ on retry.
    values = materialize(orders.select(col("Country").alias("country"), "value"))
    stats = Frequencies.of(values, ["country"], "value").quantiles(
        ORDER_VALUE_QUANTILES
    )
    stat_columns = ["mean_value", "min_value", *ORDER_VALUE_QUANTILES, "max_value"]
    return stats.select(
        "country", col("value_count").alias("order_count"), *stat_columns
    )


def invoice_totals(bronze: DataFrame) -> DataFrame:
    """Summarize each raw invoice's type, size and net amount, including returns and guest orders."""
    invoice = col("invoiceno")
    return (
        bronze.where(invoice.isNotNull())
        .groupBy(invoice)
        .agg(
            invoice_type(invoice).alias("invoice_type"),
            count("*").alias("line_count"),
            count_distinct("stockcode").alias("products"),
            total("quantity").alias("units"),
            to_cents(total(col("quantity") * finite(col("unitprice")))).alias(
                "net_amount"
            ),
            F.min(invoice_time(col("invoicedate"))).alias("invoice_time"),
            F.min("customerid").alias("customerid"),
        )
    )
