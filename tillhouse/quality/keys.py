"""Primary and foreign key constraint checks for the star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tillhouse.functions.columns import stack
from tillhouse.schemas import FOREIGN_KEYS, STAR_KEYS
from tillhouse.session import union_all


def check_referential_integrity(star: Mapping[str, DataFrame]) -> DataFrame:
    """Return keys found only in the fact table ('orphan') or only in their dimension ('unused').

    The fact table is scanned once for all four foreign keys. A union and a single aggregation
    replace joins, so skewed keys and duplicate dimension keys add no extra cost.
    """
    foreign_keys = {name: col(key) for name, key in FOREIGN_KEYS.items()}
    stack_args = ("dimension_name", "key_value", "string")
    fact_keys_df = star["fact_sales"].select(
        stack(foreign_keys, *stack_args), lit(True).alias("in_fact")
    )
    dimension_key_dfs = [
        star[name].select(
            stack({name: col(STAR_KEYS[name][0])}, *stack_args),
            lit(False).alias("in_fact"),
        )
        for name in FOREIGN_KEYS
    ]
    return (
        union_all([fact_keys_df, *dimension_key_dfs])
        .groupBy("dimension_name", "key_value")
        .agg(count_if("in_fact").alias("facts"), count("*").alias("row_count"))
        .where((col("facts") == 0) | (col("facts") == col("row_count")))
        .select(
            "dimension_name",
            "key_value",
            when(col("facts") > 0, "orphan").otherwise("unused").alias("problem"),
            "row_count",
        )
    )


def check_key_uniqueness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate business keys in the given star schema tables.

    `versions` counts distinct rows, ignoring the load timestamp; 1 means the same row was reloaded.
    """
    return union_all(_find_duplicate_keys(name, df) for name, df in tables.items())


def _find_duplicate_keys(table_name: str, df: DataFrame) -> DataFrame:
    key_columns = STAR_KEYS[table_name]
    first_key, second_key, *_ = [col(name).cast("string") for name in key_columns] + [
        lit("")
    ]
    return (
        df.groupBy(*df.drop("created_date").columns)
        .count()
        .groupBy(*key_columns)
        .agg(F.sum("count").alias("row_count"), count("*").alias("versions"))
        .where(col("row_count") > 1)
        .select(
            lit(table_name).alias("table_name"),
            first_key.alias("key_value"),
            second_key.alias("second_key_value"),
            "row_count",
            "versions",
        )
    )
