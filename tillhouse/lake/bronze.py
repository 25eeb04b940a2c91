"""Bronze layer: well-formed lines from the CSV exports, typed but otherwise unchanged."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    get,
    isnull,
    when,
)

from tillhouse.functions.csv_fields import parse_as, split_fields
from tillhouse.schemas import BRONZE
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import (
    assign_line_numbers,
    read_lines,
    add_split_position,
)
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.tables import store_with_metrics

log = logging.getLogger(__name__)

HEADER = ",".join(BRONZE)

# The `verdict` column holds one of these two values or a rejection reason.
ACCEPTED = "accepted"
SKIPPED = "skipped"

# Rejection reasons for unparseable numeric fields, in validation order.
_NUMERIC_REJECT_REASONS = {
    "Quantity": "bad_quantity",
    "UnitPrice": "bad_price",
    "CustomerID": "bad_customer",
}


def with_csv_fields(lines_df: DataFrame) -> DataFrame:
    """Split raw_text into an eight-element `fields` array; null for headers and malformed lines."""
    raw_text = col("raw_text")
    fields = when(raw_text != HEADER, split_fields(raw_text, len(BRONZE)))
    # The generator blocks predicate pushdown, so each line is split once instead of once per use.
    return lines_df.withColumn("fields", explode(array(fields)))


def get_bronze_fields() -> dict[str, Column]:
    """Map each bronze column name to its element of the `fields` array."""
    return {name: get("fields", index) for index, name in enumerate(BRONZE)}


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the bronze columns and a `verdict`. Empty and header lines are marked as skipped."""
    fields = get_bronze_fields()
    values = {
        name: parse_as(fields[name], data_type) for name, data_type in BRONZE.items()
    }
    verdict = when(col("raw_text").isin("", HEADER), SKIPPED)
    verdict = verdict.when(isnull("fields"), "bad_layout")
    for name, reason in _NUMERIC_REJECT_REASONS.items():
        verdict = verdict.when((fields[name] != "") & values[name].isNull(), reason)
    parsed_df = with_csv_fields(lines_df).withColumns(
        {**values, "verdict": verdict.otherwise(ACCEPTED)}
    )
    return parsed_df.drop("fields")


def select_accepted_lines(parsed_df: DataFrame, *keep: str) -> DataFrame:
    """Return accepted lines with the bronze columns, followed by any columns in `keep`."""
    return parsed_df.where(col("verdict") == ACCEPTED).select(*BRONZE, *keep)


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return rejected lines in raw form, with the first failed check as `reason`."""
    return (
        parsed_df.where(_is_rejected())
        .drop(*BRONZE)
        .withColumnRenamed("verdict", "reason")
    )


def parse_and_materialize(lines_df: DataFrame) -> DataFrame:
    """Materialize the output of `parse_lines` for reuse. Only rejected lines keep their raw text."""
    rejected_text = when(_is_rejected(), col("raw_text"))
    return materialize(parse_lines(lines_df).withColumn("raw_text", rejected_text))


def ingest(
    spark: SparkSession, csv_path: str, bronze_path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite bronze with the CSV exports and the quarantine table with their malformed lines.

    The files are read once. The logged row and null counts are collected during the write.
    """
    metric_exprs = {
        "rows": count("*"),
        **{name: count_if(isnull(name)) for name in BRONZE},
    }

    def write_quarantine() -> int:
        numbered_df = assign_line_numbers(
            parsed_df, _is_rejected(), ["raw_text", "verdict"]
        )
        rejected_df = numbered_df.withColumnRenamed("verdict", "reason")
        return store_with_metrics(rejected_df, quarantine_path, {"rows": count("*")})[
            1
        ]["rows"]

    with scratch_scope(spark):
        parsed_df = parse_and_materialize(
            add_split_position(read_lines(spark.read, csv_path))
        )
        (bronze, metrics), rejected_count = run_concurrently(
            spark,
            lambda: store_with_metrics(
                select_accepted_lines(parsed_df), bronze_path, metric_exprs
            ),
            write_quarantine,
        )
    log.info(
        "bronze: %d rows accepted, %d lines quarantined",
        metrics.pop("rows"),
        rejected_count,
    )
    log.info("bronze: nulls per column: %s", metrics)
    return bronze


def _is_rejected() -> Column:
    return ~col("verdict").isin(ACCEPTED, SKIPPED)
