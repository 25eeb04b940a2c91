"""Size thresholds that control how operators distribute work, read from the Spark session config."""

import re

from pyspark.sql import SparkSession

BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"
BLOCK_ROWS_CONF = "spark.tillhouse.blockRows"
ROWS_PER_TASK_CONF = "spark.tillhouse.rowsPerTask"

_SIZE_PREFIXES = ["", "k", "m", "g", "t", "p"]
_NARROW_ROWS_PER_TASK = 2_000_000


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    size = spark.conf.get(BROADCAST_THRESHOLD_CONF).strip().lower()
    number, prefix = re.match(r"(-?\d+)([kmgtp]?)", size).groups()
    return int(number) * 1024 ** _SIZE_PREFIXES.index(prefix)


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, "200000"))


def get_max_block_rows(spark: SparkSession) -> int:
    """Return the maximum rows per table block. Changing any row rewrites its entire block."""
    return int(spark.conf.get(BLOCK_ROWS_CONF, "1000000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the tasks needed to aggregate `row_count` narrow numeric rows in memory."""
    return max(get_shuffle_partitions(spark), row_count // _NARROW_ROWS_PER_TASK + 1)
