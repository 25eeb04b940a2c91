"""Manage Spark catalog databases, tables and views. Names are always qualified by database."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.errors import SPARK_ERRORS, JobError, get_root_cause
from tillhouse.functions.columns import quote_identifier, type_name
from tillhouse.session import run_concurrently, create_small_df
from tillhouse.sources.files import qualify_path
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import store

log = logging.getLogger(__name__)


def qualify_name(database: str, name: str) -> str:
    """Return an object's quoted, database-qualified name for use in SQL."""
    return f"{quote_identifier(database)}.{quote_identifier(name)}"


def ensure_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, at `location` or in the warehouse directory."""
    statement = f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}"
    if location is None:
        spark.sql(statement)
    else:
        spark.sql(f"{statement} LOCATION :location", args={"location": location})


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[str]:
    """Create a temporary database in scratch space, yield its name and drop it on exit."""
    database = f"tillhouse_{uuid.uuid4().hex}"
    ensure_database(spark, database, new_scratch_path(spark, "catalog"))
    try:
        yield database
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def list_databases(spark: SparkSession) -> DataFrame:
    """Return database_name and is_current for every database."""
    name = col("namespace")
    is_current = name == spark.catalog.currentDatabase()
    return spark.sql("SHOW DATABASES").select(
        name.alias("database_name"), is_current.alias("is_current")
    )


def list_objects(spark: SparkSession, database: str) -> dict[str, str]:
    """Map each object name in a database to 'table' or 'view', excluding temporary views."""
    views, objects = (
        {row[1] for row in spark.sql(statement).collect() if not row.isTemporary}
        for statement in (
            f"SHOW VIEWS IN {quote_identifier(database)}",
            f"SHOW TABLES IN {quote_identifier(database)}",
        )
    )
    return {name: "view" if name in views else "table" for name in sorted(objects)}


@contextmanager
def using_database(spark: SparkSession, database: str) -> Iterator[None]:
    """Set the current database and restore the previous one on exit."""
    previous_database = spark.catalog.currentDatabase()
    spark.sql(f"USE {quote_identifier(database)}")
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def save_tables(
    spark: SparkSession, database: str, tables: Mapping[str, DataFrame]
) -> None:
    """Save DataFrames as managed Parquet tables, replacing any table or view of the same name."""
    _drop_objects(
        spark, database, _filter_objects_by_name(list_objects(spark, database), *tables)
    )
    save_tasks = [
        partial(
            df.write.saveAsTable, qualify_name(database, name), "parquet", "overwrite"
        )
        for name, df in tables.items()
    ]
    run_concurrently(spark, *save_tasks)


def publish_tables(
    spark: SparkSession, database: str, tables: Mapping[str, DataFrame]
) -> None:
    """Overwrite each table under the database location and register it as an external table.

    Unlike `save_tables`, this tolerates files left by an interrupted run or by a run whose catalog
    no longer exists. Dropping such a table leaves its files for the next publish to overwrite.
    """
    database_dir = unquote(
        spark.catalog.getDatabase(quote_identifier(database)).locationUri
    )
    paths = {name: f"{database_dir}/{name.lower()}" for name in tables}
    _drop_objects(
        spark, database, _filter_objects_by_name(list_objects(spark, database), *tables)
    )
    run_concurrently(
        spark, *[partial(store, tables[name], path) for name, path in paths.items()]
    )
    register_tables(spark, database, paths)


def register_tables(
    spark: SparkSession, database: str, paths: Mapping[str, str]
) -> None:
    """Register existing Parquet data in place as external tables. Dropping them keeps the files."""
    _drop_objects(
        spark, database, _filter_objects_by_name(list_objects(spark, database), *paths)
    )
    for name, path in paths.items():
        spark.catalog.createTable(
            qualify_name(database, name), qualify_path(spark, path), "parquet"
        )


def create_view(spark: SparkSession, database: str, name: str, query: str) -> None:
    """Create a permanent view from a query, replacing any table or view of the same name."""
    _drop_objects(
        spark, database, _filter_objects_by_name(list_objects(spark, database), name)
    )
    spark.sql(f"CREATE VIEW {qualify_name(database, name)} AS {query}")


def describe_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Return an object's extended catalog metadata: columns, type, format and location."""
    return spark.sql(f"DESCRIBE EXTENDED {qualify_name(database, name)}")


def build_inventory(spark: SparkSession, database: str) -> DataFrame:
    """List every column of a database's tables and views, with its type and the object's row count.

    An unreadable object gets a single row in which only table_name is set.
    """
    for row in list_databases(spark).collect():
        log.info(
            "Database %s%s", row.database_name, " (current)" if row.is_current else ""
        )
    with using_database(spark, database):
        row_counts = count_rows(spark, database, list(list_objects(spark, database)))
        inventory_rows = [
            (name, field.name.lower(), ordinal, type_name(field), row_count)
            for name, row_count in row_counts.items()
            if row_count is not None
            for ordinal, field in enumerate(
                spark.table(qualify_name(database, name)).schema, 1
            )
        ]
    inventory_rows += [
        (name, *[None] * 4)
        for name, row_count in row_counts.items()
        if row_count is None
    ]
    schema = "table_name string, column_name string, ordinal int, data_type string, row_count long"
    return create_small_df(spark, inventory_rows, schema)


def count_rows(
    spark: SparkSession, database: str, names: list[str]
) -> dict[str, int | None]:
    """Return each object's row count, or None if unreadable (e.g. a view of a dropped table)."""

    def try_count(name: str) -> int | None:
        try:
            return spark.table(qualify_name(database, name)).count()
        except SPARK_ERRORS as error:
            log.warning(
                "%s.%s cannot be read: %s", database, name, get_root_cause(error)
            )
            return None

    return dict(
        zip(
            names,
            run_concurrently(spark, *[partial(try_count, name) for name in names]),
        )
    )


def reset_database(
    spark: SparkSession,
    database: str,
    witnesses: Sequence[str] = (),
    allow_default: bool = False,
) -> DataFrame:
    """Drop all tables and views in a database and report prior row counts and what still exists.

    The database itself is kept. Objects in the `witnesses` databases are also reported, to show
    that they were not dropped. Resetting `default` requires `allow_default`, because it holds
    every user's unqualified tables.
    """
    if database.lower() == "default" and not allow_default:
        raise JobError(
            "Refusing to reset the default database unless that is asked for"
        )
    objects_before = {db: list_objects(spark, db) for db in (database, *witnesses)}
    row_counts = {
        db: count_rows(spark, db, list(objects))
        for db, objects in objects_before.items()
    }
    _drop_objects(spark, database, objects_before[database])
    objects_after = {db: list_objects(spark, db) for db in objects_before}
    report = [
        (db, name, kind, row_counts[db][name], name in objects_after[db])
        for db, objects in objects_before.items()
        for name, kind in objects.items()
    ]
    return create_small_df(
        spark,
        report,
        "database_name string, object_name string, object_kind string, rows_before long, "
        "still_exists boolean",
    )


def _filter_objects_by_name(objects: Mapping[str, str], *names: str) -> dict[str, str]:
    lowercase_names = {name.lower() for name in names}
    return {
        name: kind for name, kind in objects.items() if name.lower() in lowercase_names
    }


def _drop_objects(
    spark: SparkSession, database: str, objects: Mapping[str, str]
) -> None:
    views_first = sorted(objects, key=lambda name: objects[name] != "view")
    for name in views_first:
        spark.sql(
            f"DROP {objects[name].upper()} IF EXISTS {qualify_name(database, name)}"
        )
