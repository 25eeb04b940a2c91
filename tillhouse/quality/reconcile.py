"""Reconciliation of totals between silver, the sales fact table and the marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from tillhouse.functions.numbers import total
from tillhouse.functions.times import month_id
from tillhouse.session import union_all

_EXACT_DECIMAL_TYPE = "decimal(38,15)"
# Per-row rounding error bounds for a sum: relative for doubles, and absolute for amounts cast to
# `_EXACT_DECIMAL_TYPE`.
_DOUBLE_EPSILON = 2.0**-52
_DECIMAL_EPSILON = 1e-15


def exact_sum(amount: Column) -> Column:
    """Sum as decimals so row order has no effect; magnitudes of 1e12 or more use doubles."""
    in_range = F.abs(amount) < 1e12
    decimal_sum = total(when(in_range, amount).cast(_EXACT_DECIMAL_TYPE))
    return decimal_sum.cast("double") + total(when(~in_range, amount))


def sums_within_tolerance(sums: list[Column], row_count: Column) -> Column:
    """Check whether sums of positive amounts match within rounding error for `row_count` rows."""
    tolerance = row_count * (least(*sums) * _DOUBLE_EPSILON + _DECIMAL_EPSILON)
    return greatest(*sums) <= least(*sums) + tolerance


def reconcile_layers(
    silver: DataFrame, fact: DataFrame, sales_summary: DataFrame
) -> DataFrame:
    """Compare monthly line counts and revenue across silver, the fact table and the sales mart.

    The tables are updated by separate jobs, so a mismatched month shows which table is stale.
    """
    dated_df = silver.where(isnotnull("InvoiceDate"))
    amounts = {
        "silver": dated_df.select(month_id("InvoiceDate"), "TotalAmount"),
        "fact": fact.select(F.expr("date_id div 100").cast("int"), "total_amount"),
        "mart": sales_summary.select(month_id("Month"), "Revenue"),
    }
    combined_df = union_all(
        df.toDF("month_id", "amount").withColumn("source", lit(name))
        for name, df in amounts.items()
    )
    source = col("source")
    line_counts = {
        f"{name}_lines": count_if(source == name) for name in ("silver", "fact")
    }
    revenue_sums = {
        f"{name}_revenue": exact_sum(when(source == name, col("amount")))
        for name in amounts
    }
    silver_lines, fact_lines = map(col, line_counts)
    silver_revenue, fact_revenue, mart_revenue = map(col, revenue_sums)
    # Fact amounts are copied from silver; the mart sums doubles, so its tolerance grows per line.
    is_reconciled = (
        (silver_lines == fact_lines)
        & sums_within_tolerance([silver_revenue, fact_revenue], lit(4))
        & sums_within_tolerance([silver_revenue, mart_revenue], silver_lines)
    )
    agg_exprs = [
        expr.alias(name) for name, expr in (line_counts | revenue_sums).items()
    ]
    return (
        combined_df.groupBy("month_id")
        .agg(*agg_exprs)
        .withColumn("agrees", is_reconciled)
    )


def is_customer_spend_reconciled(
    silver: DataFrame, customer_metrics: DataFrame
) -> bool:
    """Check whether total customer spend matches silver, including rows with no timestamp."""
    combined_df = silver.select("TotalAmount").unionByName(
        customer_metrics.select("TotalSpend"), True
    )
    sums = [exact_sum(col(name)) for name in combined_df.columns]
    return combined_df.agg(sums_within_tolerance(sums, count("TotalAmount"))).first()[0]
