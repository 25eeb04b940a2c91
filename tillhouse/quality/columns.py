"""Validation of stored tables against the declared schemas that downstream readers rely on."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.columns import type_name
from tillhouse.quality.layers import null_profile
from tillhouse.schemas import STORED_TABLES
from tillhouse.session import run_concurrently, create_small_df


def check_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the types and null count of each declared or stored column in silver and gold tables.

    The status is 'ok', 'missing', 'undeclared' or 'wrong_type'. Column names are case-sensitive.
    """
    profiles = run_concurrently(
        spark, *[null_profile(df).first for df in tables.values()]
    )
    rows = []
    for (table_name, df), profile in zip(tables.items(), profiles):
        declared_types = STORED_TABLES[table_name]
        null_counts = profile.asDict()
        stored_types = {field.name: type_name(field) for field in df.schema}
        for name in declared_types | stored_types:
            types = declared_types.get(name), stored_types.get(name)
            rows.append(
                (
                    table_name,
                    name,
                    *types,
                    null_counts.get(name),
                    _get_column_status(*types),
                )
            )
    return create_small_df(
        spark,
        rows,
        "table_name string, column_name string, declared_type string, stored_type string, "
        "null_count long, status string",
    )


def _get_column_status(declared_type: str | None, stored_type: str | None) -> str:
    if stored_type is None:
        return "missing"
    if declared_type is None:
        return "undeclared"
    return "ok" if stored_type == declared_type else "wrong_type"
