"""Star schema repair for warehouses that enforce primary and foreign key constraints."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc, lit

from tillhouse.functions.invoices import NO_DESCRIPTION, invoice_type
from tillhouse.functions.times import date_of_id
from tillhouse.lake.star import (
    STAR_BUILDERS,
    calendar_attributes,
    resolve_load_time,
    with_created_date,
)
from tillhouse.operators.ranking import first_per_group
from tillhouse.schemas import FOREIGN_KEYS, STAR_KEYS
from tillhouse.session import run_concurrently, create_small_df
from tillhouse.sources.tables import row_counts, store


def repair_star(
    star: Mapping[str, DataFrame], gold_path: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Write a copy of a star schema with unique keys and no orphaned facts to a new location.

    Deduplication keeps the latest load per key, preferring rows with a description. Orphaned
    foreign keys get an inferred dimension row, so no sales are dropped. Returns each table's row
    counts before and after, and the number of duplicates removed and keys added.
    """
    spark = star["fact_sales"].sparkSession
    load_time = resolve_load_time(loaded_at)
    repair_tasks = [
        partial(_write_repaired_table, star, name, f"{gold_path}/{name}", load_time)
        for name in STAR_BUILDERS
    ]
    rows_before, *repair_counts = run_concurrently(
        spark, partial(row_counts, star), *repair_tasks
    )
    report_rows = [
        (
            name,
            rows_before[name],
            rows_before[name] + added - rows_after,
            added,
            rows_after,
        )
        for name, (rows_after, added) in zip(STAR_BUILDERS, repair_counts)
    ]
    return create_small_df(
        spark,
        report_rows,
        "table_name string, rows_before long, repeats_removed long, keys_added long, "
        "rows_after long",
    )


def _write_repaired_table(
    star: Mapping[str, DataFrame], name: str, path: str, loaded_at: datetime
) -> tuple[int, int]:
    """Write a table with one row per key and return its total and inferred row counts."""
    candidates_df = star[name].withColumn("inferred", lit(False))
    if name in FOREIGN_KEYS:
        # Deduplication drops inferred rows for keys that already exist, which avoids an anti join.
        inferred_df = with_created_date(
            _infer_dimension_rows(star["fact_sales"], name), loaded_at
        )
        inferred_df = inferred_df.withColumn("inferred", lit(True))
        candidates_df = candidates_df.unionByName(inferred_df, allowMissingColumns=True)
    deduplicated_df = first_per_group(
        candidates_df, STAR_KEYS[name], _deduplication_order(star[name])
    )
    observation = Observation()
    metric_exprs = [count("*").alias("rows"), count_if("inferred").alias("added")]
    store(deduplicated_df.observe(observation, *metric_exprs).drop("inferred"), path)
    return observation.get["rows"], observation.get["added"]


def _infer_dimension_rows(fact: DataFrame, dimension: str) -> DataFrame:
    key = STAR_KEYS[dimension][0]
    facts_by_key = fact.groupBy(col(FOREIGN_KEYS[dimension]).alias(key))
    full_date = date_of_id(col(key))
    attributes = {
        "dim_customer": {},
        "dim_product": {
            "description": lit(NO_DESCRIPTION),
            "unit_price": col("top_price"),
        },
        "dim_date": {"full_date": full_date, **calendar_attributes(full_date)},
        "dim_invoice": {"invoice_type": invoice_type(col(key))},
    }
    max_price_df = facts_by_key.agg(F.max("unit_price").alias("top_price"))
    return max_price_df.withColumns(attributes[dimension]).drop("top_price")


def _deduplication_order(df: DataFrame) -> list[Column]:
    """Prefer existing rows, then those with a description, then the latest; break ties by value."""
    description_order = (
        [col("description") == NO_DESCRIPTION] if "description" in df.columns else []
    )
    tie_breakers = map(asc_nulls_last, df.columns)
    return [col("inferred"), *description_order, desc("created_date"), *tie_breakers]
