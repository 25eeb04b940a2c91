"""Read-only validation that a gold star schema written by another run is ready to load."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.columns import column, type_name
from tillhouse.lake.star import STAR_BUILDERS
from tillhouse.lake.storage import read_stored
from tillhouse.operators.joins import Lookup, lookup_join
from tillhouse.quality.keys import check_referential_integrity
from tillhouse.quality.layers import INVALID, VALID, Verdict, check_table
from tillhouse.schemas import FOREIGN_KEYS, ROW_KEYS, STORED_TABLES, to_ddl
from tillhouse.session import run_concurrently, create_small_df


def verify_star(spark: SparkSession, gold_path: str) -> Verdict:
    """Validate the schemas, key uniqueness and referential integrity of the five tables.

    An unreadable or incomplete table fails validation, and the other tables are still checked.
    """
    paths = {name: f"{gold_path}/{name}" for name in STAR_BUILDERS}
    check_tasks = [
        partial(check_table, spark, name, path, STORED_TABLES[name])
        for name, path in paths.items()
    ]
    checks = dict(zip(STAR_BUILDERS, run_concurrently(spark, *check_tasks)))
    tables = {
        name: (
            create_small_df(spark, [], to_ddl(STORED_TABLES[name]))
            if checks[name].error
            else read_stored(spark, path, name)
        )
        for name, path in paths.items()
    }
    star = {name: _select_declared_columns(name, df) for name, df in tables.items()}
    count_tasks = [
        star[name].select(*ROW_KEYS[name]).distinct().count for name in STAR_BUILDERS
    ]
    orphan_count, *key_counts = run_concurrently(
        spark, partial(_count_orphan_rows, star), *count_tasks
    )

    rows = []
    for (name, check), distinct_key_count in zip(checks.items(), key_counts):
        if check.error:
            rows.append((name, *[None] * 6, check.status))
            continue
        violations = [
            ",".join(check.missing_columns),
            ",".join(_find_type_mismatches(name, tables[name])),
            check.row_count - distinct_key_count,
            orphan_count if name == "fact_sales" else 0,
        ]
        status = INVALID if check.status == VALID and any(violations) else check.status
        rows.append(
            (
                name,
                check.row_count,
                sum(check.null_counts.values()),
                *violations,
                status,
            )
        )
    is_ready = all(row[-1] == VALID for row in rows)
    report_df = create_small_df(
        spark,
        rows,
        "table_name string, row_count long, null_cells long, missing_columns string, "
        "mistyped_columns string, surplus_rows long, orphan_rows long, status string",
    )
    return Verdict(is_ready, report_df.withColumn("ready", lit(is_ready)))


def _select_declared_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Select the declared columns case-insensitively, filling missing columns with nulls."""
    stored_columns = {name.lower(): column(name) for name in df.columns}
    return df.select(
        *[
            stored_columns.get(name.lower(), lit(None).cast(data_type)).alias(name)
            for name, data_type in STORED_TABLES[table_name].items()
        ]
    )


def _find_type_mismatches(table_name: str, df: DataFrame) -> list[str]:
    stored_types = {field.name.lower(): type_name(field) for field in df.schema}
    declared_types = STORED_TABLES[table_name].items()
    return [
        name
        for name, data_type in declared_types
        if stored_types.get(name.lower(), data_type) != data_type
    ]


def _count_orphan_rows(star: Mapping[str, DataFrame]) -> int:
    """Count fact rows with any orphaned foreign key, skipping the joins if there are none."""
    orphans = Lookup.of(
        check_referential_integrity(star).where(col("problem") == "orphan")
    )
    if not orphans.row_count:
        return 0
    fact_keys_df = star["fact_sales"].select(
        *[col(key).cast("string") for key in FOREIGN_KEYS.values()]
    )
    valid_df = fact_keys_df.dropna()
    for name, key in FOREIGN_KEYS.items():
        orphan_keys = (
            orphans.where(col("dimension_name") == name).select("key_value").named(key)
        )
        valid_df = lookup_join(
            valid_df, orphan_keys, [key], "left_anti", keys_from=fact_keys_df
        )
    return fact_keys_df.count() - valid_df.count()
