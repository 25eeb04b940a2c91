"""Bronze layer audits: cleaning outcomes, duplicate keys and data drift."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnull,
    struct,
    when,
)

from tillhouse.functions.invoices import is_return_invoice
from tillhouse.functions.numbers import finite, nan_to_null, total
from tillhouse.functions.times import first_day_of_month, invoice_time
from tillhouse.lake.silver import has_required_keys, standardize, deduplication_order
from tillhouse.operators.joins import Lookup, lookup_join
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.ranking import flag_first_per_group
from tillhouse.schemas import BRONZE, LINE_KEY
from tillhouse.session import run_concurrently, create_small_df
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import store

OUTCOMES = ["null_key", "duplicate", "bad_quantity", "bad_price", "bad_date", "loaded"]

_RAW_COLUMNS = [name.lower() for name in BRONZE]
_KEY = [name.lower() for name in LINE_KEY]


def find_duplicate_keys(bronze: DataFrame) -> Lookup:
    """Return the duplicate line keys among rows with all required keys, flagged as `repeated`.

    Duplicates are rare, so finding them first avoids sorting and comparing all the other rows.
    """
    keys_df = (
        bronze.where(has_required_keys())
        .groupBy(*_KEY)
        .agg((count("*") > 1).alias("repeated"))
    )
    return Lookup.of(keys_df.where("repeated"))


def add_cleaning_outcome(bronze: DataFrame) -> DataFrame:
    """Add an `outcome` to each raw bronze row: the first cleaning rule it fails, or 'loaded'."""
    lines_df = standardize(
        bronze, struct(*bronze.columns).alias("raw"), has_required_keys().alias("keyed")
    )
    flagged_df = flag_first_per_group(
        lines_df, [*LINE_KEY, "keyed"], deduplication_order(), "survives"
    )
    outcome = (
        when(~has_required_keys(), "null_key")
        .when(~col("survives"), "duplicate")
        .when(col("Quantity") <= 0, "bad_quantity")
        .when(col("UnitPrice") <= 0, "bad_price")
        .when(isnull("InvoiceDate"), "bad_date")
        .otherwise("loaded")
    )
    return flagged_df.select("raw.*", outcome.alias("outcome"))


def audit_cleaning(bronze: DataFrame, rejects_path: str) -> DataFrame:
    """Write the rows excluded from the sales fact and return row and unit counts per outcome."""
    metric_exprs = []
    for outcome in OUTCOMES:
        has_outcome = col("outcome") == outcome
        metric_exprs.append(count_if(has_outcome).alias(f"{outcome}_rows"))
        metric_exprs.append(
            total(when(has_outcome, col("Quantity"))).alias(f"{outcome}_units")
        )
    observation = Observation()
    rejected_df = (
        add_cleaning_outcome(bronze)
        .observe(observation, *metric_exprs)
        .where(col("outcome") != "loaded")
    )
    store(rejected_df, rejects_path)
    metrics = observation.get
    rows = [
        (name, metrics[f"{name}_rows"], metrics[f"{name}_units"]) for name in OUTCOMES
    ]
    return create_small_df(
        bronze.sparkSession, rows, "outcome string, row_count long, units long"
    )


def find_duplicate_key_conflicts(bronze: DataFrame) -> DataFrame:
    """Return duplicate (invoice, product) keys and the columns with conflicting values."""
    differing_columns = [
        when(_has_multiple_values(name), name)
        for name in _RAW_COLUMNS
        if name not in _KEY
    ]
    duplicates_df = lookup_join(
        bronze.where(has_required_keys()),
        find_duplicate_keys(bronze),
        _KEY,
        "left_semi",
    )
    return (
        _count_by_distinct_row(duplicates_df)
        .groupBy(*_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("versions"),
            concat_ws(",", *differing_columns).alias("differing_columns"),
            total(col("quantity") * col("copies")).alias("units"),
        )
    )


def profile_by_month(bronze: DataFrame) -> DataFrame:
    """Return monthly row, duplicate and product counts, guest/return shares and median price."""
    month = first_day_of_month(invoice_time(col("invoicedate"))).alias("month_start")
    row_count = F.sum("copies")

    def share_where(condition: Column) -> Column:
        return total(when(condition, col("copies"))) / row_count

    counts_df = (
        _count_by_distinct_row(bronze)
        .groupBy(month)
        .agg(
            row_count.alias("row_count"),
            share_where(isnull("customerid")).alias("guest_share"),
            share_where(is_return_invoice(col("invoiceno"))).alias("return_share"),
            (row_count - count("*")).alias("duplicate_rows"),
            count_distinct("stockcode").alias("products"),
        )
    )
    prices_df = bronze.select(month, finite(col("unitprice")).alias("price"))
    counts_df, medians_df = run_concurrently(
        bronze.sparkSession,
        lambda: materialize(counts_df),
        lambda: exact_quantiles(
            prices_df, ["month_start"], "price", {"median_price": 0.5}
        ),
    )
    same_month = counts_df["month_start"].eqNullSafe(medians_df["month_start"])
    return counts_df.join(medians_df, same_month, "left").select(
        counts_df["*"], "median_price"
    )


def _count_by_distinct_row(bronze: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row as `copies`, treating NaN prices as null."""
    df = bronze.select(*_RAW_COLUMNS).withColumn(
        "unitprice", nan_to_null(col("unitprice"))
    )
    return df.groupBy(*_RAW_COLUMNS).agg(count("*").alias("copies"))


def _has_multiple_values(name: str) -> Column:
    """Check whether a column has multiple distinct values in a group, counting null as a value."""
    non_null_count = count(name)
    return (F.min(name) != F.max(name)) | (
        (non_null_count > 0) & (non_null_count < count("*"))
    )
