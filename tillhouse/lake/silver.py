"""Silver layer: valid sales to known customers, one row per invoice and product, with totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, desc, isnotnull, lit

from tillhouse.functions.invoices import NO_DESCRIPTION
from tillhouse.functions.numbers import nan_to_null
from tillhouse.functions.times import invoice_time
from tillhouse.operators.joins import SALT_COLUMN, HotKeys
from tillhouse.operators.ranking import first_per_group
from tillhouse.schemas import LINE_KEY


def has_required_keys() -> Column:
    """Return a predicate for raw rows with non-null invoice, product and customer keys."""
    return isnotnull("InvoiceNo") & isnotnull("StockCode") & isnotnull("CustomerID")


def standardize(raw_df: DataFrame, *keep: Column | str) -> DataFrame:
    """Apply silver column names and types, fill missing values and parse the invoice timestamp."""
    price = nan_to_null(col("UnitPrice").try_cast("double"))
    return raw_df.select(
        col("InvoiceNo").cast("string").alias("InvoiceNo"),
        col("StockCode").cast("string").alias("StockCode"),
        coalesce("Description", lit(NO_DESCRIPTION)).alias("Description"),
        coalesce(col("Quantity").try_cast("int"), lit(0)).alias("Quantity"),
        invoice_time(col("InvoiceDate")).alias("InvoiceDate"),
        coalesce(price, lit(0.0)).alias("UnitPrice"),
        col("CustomerID").cast("bigint").alias("CustomerID"),
        col("Country").alias("Country"),
        *keep,
    )


def deduplication_order() -> list[Column]:
    """Return the sort order that ranks the row to keep first among standardized duplicates.

    Sorts by quantity and price descending, then by description, timestamp, customer and country
    ascending with nulls last. Every non-key column is used, so input order never matters.
    """
    tiebreakers = ["Description", "InvoiceDate", "CustomerID", "Country"]
    return [desc("Quantity"), desc("UnitPrice"), *map(asc_nulls_last, tiebreakers)]


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep one standardized row per key, with map-side deduplication before the shuffle."""
    return first_per_group(df, LINE_KEY, deduplication_order())


def is_valid_sale() -> Column:
    """Return a predicate for standardized rows with a positive quantity and unit price."""
    return (col("Quantity") > 0) & (col("UnitPrice") > 0)


def with_amount(df: DataFrame) -> DataFrame:
    """Add the unrounded line total as TotalAmount."""
    return df.withColumn("TotalAmount", col("Quantity") * col("UnitPrice"))


def clean(bronze: DataFrame) -> DataFrame:
    """Build silver from bronze. A key is dropped if its top-ranked row is not a valid sale."""
    return _deduplicate_and_filter_sales(_select_candidate_lines(bronze))


def clean_range_partitioned(bronze: DataFrame) -> DataFrame:
    """Return the same rows as `clean`, range-partitioned by key.

    The range shuffle also co-locates duplicates. Only hot keys, which have too many rows for one
    task, are deduplicated beforehand.
    """
    df = _select_candidate_lines(bronze)
    if hot_keys := HotKeys.of(df, LINE_KEY):
        salted_df = hot_keys.spread(df)
        is_hot = col(SALT_COLUMN) > 0
        df = (
            salted_df.where(~is_hot)
            .union(deduplicate(salted_df.where(is_hot)))
            .drop(SALT_COLUMN)
        )
    return _deduplicate_and_filter_sales(df.repartitionByRange(*LINE_KEY))


def _select_candidate_lines(bronze: DataFrame) -> DataFrame:
    # Deduplication keeps the highest quantity, so filtering non-positive quantities at the scan
    # cannot change the result. The price filter must run after deduplication.
    return standardize(
        bronze.where(has_required_keys() & (col("Quantity").try_cast("int") > 0))
    )


def _deduplicate_and_filter_sales(df: DataFrame) -> DataFrame:
    return with_amount(deduplicate(df).where(is_valid_sale()))
