"""Read and write Parquet tables."""

import logging
import secrets
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from tillhouse.session import create_small_df, union_all

log = logging.getLogger(__name__)


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a data directory."""
    return read_parquet(spark, get_table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, interpreting timestamps without a time zone as UTC."""
    df = spark.read.parquet(path)
    schema = StructType(
        [
            (
                StructField(field.name, TimestampType())
                if isinstance(field.dataType, TimestampNTZType)
                else field
            )
            for field in df.schema
        ]
    )
    return df if schema == df.schema else spark.read.schema(schema).parquet(path)


def store(
    frame: DataFrame, path: str, partition: str | list[str] | None = None
) -> DataFrame:
    """Overwrite a table and read it back, so that downstream steps don't recompute it."""
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=partition)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def store_with_metrics(
    frame: DataFrame, path: str, metrics: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `store`, but also collect aggregate metrics during the write."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    return store(frame.observe(observation, *metric_exprs), path), observation.get


def append(frame: DataFrame, path: str, partition: str | None = None) -> None:
    """Append rows to a table without picking up uncommitted files from a killed append."""
    # Hadoop commits every finished task of an application attempt, and the attempt ID defaults to 0.
    attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbelow(2**31)}
    frame.write.options(**attempt_options).parquet(path, "append", partition)


def overwrite_partitions(
    frame: DataFrame, path: str, partition: str | list[str]
) -> None:
    """Overwrite only the partitions present in the DataFrame (dynamic partition overwrite)."""
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, partitionBy=partition)


def clear_partition(table: DataFrame, partition_values: Mapping[str, int]) -> None:
    """Truncate one partition of `table`, which must be read directly from its directory."""
    spark = table.sparkSession
    partition_spec = ", ".join(
        f"{name} = {value:d}" for name, value in partition_values.items()
    )
    spark.sql(
        f"INSERT OVERWRITE {{table}} PARTITION ({partition_spec}) SELECT * FROM {{nothing}}",
        table=table,
        nothing=create_small_df(
            spark, [], table.drop(*partition_values).schema.toDDL()
        ),
    )


def row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of several tables in one job. Parquet counts come from file footers."""
    names_df = union_all(
        table.select(lit(name).alias("name")) for name, table in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(
        map(tuple, names_df.groupBy("name").count().collect())
    )


def log_sample(name: str, frame: DataFrame, num_rows: int) -> None:
    """Log a table's schema and its first `num_rows` rows."""
    schema = ", ".join(f"{column} {dtype}" for column, dtype in frame.dtypes)
    sample = "".join(
        "\n    " + " | ".join(map(str, row)) for row in frame.take(num_rows)
    )
    log.info("%s (%s)%s", name, schema, sample)
