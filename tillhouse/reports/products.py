"""Product reports: best sellers, revenue concentration, price history and duplicate codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_distinct,
    isnotnull,
    least,
    lit,
    struct,
    trim,
)

from tillhouse.functions.invoices import NO_DESCRIPTION
from tillhouse.functions.numbers import is_positive_finite, to_cents
from tillhouse.functions.times import to_calendar_date
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import Lookup, lookup_join
from tillhouse.operators.periods import build_validity_periods
from tillhouse.operators.ranking import (
    mode_per_group,
    add_running_totals,
    top_n_per_group,
)


def top_products_by_country(silver: DataFrame, n: int = 10) -> DataFrame:
    """Return each country's top `n` products by revenue rounded to cents, then by stock code."""
    products = (
        silver.groupBy("Country", "StockCode")
        .agg(F.sum("TotalAmount"), F.sum("Quantity"), count_distinct("CustomerID"))
        .toDF("country", "stockcode", "revenue", "units", "customer_count")
    )
    order_by = [to_cents("revenue").desc(), asc("stockcode")]
    top_products = top_n_per_group(products, ["country"], order_by, n)
    return top_products.select("country", "rank_no", *products.columns[1:])


def revenue_share(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Rank all products by revenue and compute their cumulative revenue share."""
    valid_sales = fact.where(is_positive_finite(col("total_amount")))
    revenues = valid_sales.groupBy("stock_code").agg(
        F.sum("total_amount").alias("revenue")
    )
    order_by = [to_cents("revenue").desc(), asc("stock_code")]
    ranked = add_running_totals(
        revenues, order_by, {"rank_no": lit(1), "earned": col("revenue")}
    )
    descriptions = mode_per_group(dim_product, ["stock_code"], "description")
    share = least(col("earned") / col("earned_total"), lit(1.0))
    return ranked.join(descriptions, "stock_code", "left").select(
        "stock_code",
        "description",
        "revenue",
        "rank_no",
        share.alias("cumulative_share"),
    )


def price_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of product prices, each valid until the next price change.

    Each day uses the most frequent price on the product's lines, taking the highest on ties.
    """
    price_counts = (
        silver.where(isnotnull("InvoiceDate"))
        .groupBy("StockCode", to_calendar_date("InvoiceDate"), "UnitPrice")
        .count()
        .toDF("stock_code", "day", "unit_price", "lines")
    )
    mode_price = F.max(struct("lines", "unit_price"))["unit_price"].alias("unit_price")
    daily_prices = price_counts.groupBy("stock_code", "day").agg(mode_price)
    return build_validity_periods(daily_prices, "stock_code", "day", "unit_price")


def group_stock_codes(dim_product: DataFrame) -> DataFrame:
    """Group stock codes transitively linked by shared descriptions under their minimum code.

    Each code is linked only to the minimum code for each of its descriptions. This gives the same
    connected components as linking all pairs, with one edge per row even for common descriptions.
    """
    description = col("description")
    products = dim_product.where(
        (description != NO_DESCRIPTION) & (trim(description) != "")
    )
    lookup = Lookup.of(
        products.groupBy("description")
        .agg(
            F.min("stock_code").alias("first_code"),
            F.max("stock_code").alias("last_code"),
        )
        .where(col("first_code") != col("last_code"))
    )
    edges = lookup_join(products, lookup, ["description"], "inner").select(
        "stock_code", "first_code"
    )
    components = connected_components(edges).withColumnRenamed("vertex", "stock_code")
    return (
        dim_product.select("stock_code")
        .distinct()
        .join(components, "stock_code", "left")
        .select(
            "stock_code",
            coalesce("component", "stock_code").alias("group_code"),
            coalesce("component_size", lit(1)).alias("group_size"),
        )
    )
