"""Data folder readers shared by the built-in queries of several packages."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.lake.silver import clean
from tillhouse.lake.star import STAR_BUILDERS, join_sales_to_dates
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import read_table


def compute_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the invoice lines without persisting them, for jobs that read silver only once."""
    return clean(read_table(spark, data_dir, "invoice_lines"))


def read_historical_star(
    spark: SparkSession,
    data_dir: str,
    table_names: Iterable[str] = tuple(STAR_BUILDERS),
) -> dict[str, DataFrame]:
    """Read the star schema tables for closed years, which are stored with the prefix `past_`."""
    readers = {
        name: partial(read_table, spark, data_dir, f"past_{name}")
        for name in table_names
    }
    return dict(zip(readers, run_concurrently(spark, *readers.values())))


def read_historical_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales facts for closed years joined to their dates, excluding undated rows."""
    return join_sales_to_dates(
        *read_historical_star(spark, data_dir, ["fact_sales", "dim_date"]).values()
    )
