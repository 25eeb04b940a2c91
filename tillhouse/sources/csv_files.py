"""Read and write CSV for other tools, and read incoming exports as raw text lines."""

import uuid

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillhouse.sources.scratch import materialize

# RFC 4180 with a header, whitespace preserved, and UTC timestamps with microsecond precision.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# A large export may arrive as part files in a directory named file_name=<export name>.
_PARTITION_DIR_PATTERN = r"/file_name=([^/]+)/[^/]+\z"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV directory, writing nulls as empty fields and quoting empty strings."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with a header, in `write_csv` format. Schema inference costs an extra pass.

    Files with multiline fields are not splittable. Disable `multi_line` for other files so that
    multiple tasks can read one large file in parallel.
    """
    # Spark reads an unquoted empty field as `nullValue`, so a random sentinel that matches no data
    # distinguishes nulls from quoted empty strings.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, nullValue=uuid.uuid4().hex
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None, mode="FAILFAST")


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read all lines under a path as raw_text, file_path and block_start (the split's offset)."""
    lines = reader.option("recursiveFileLookup", True).text(path)
    return lines.select(
        col("value").alias("raw_text"),
        col("_metadata.file_path"),
        col("_metadata.file_block_start").alias("block_start"),
    )


def add_split_position(lines: DataFrame) -> DataFrame:
    """Add `place`, an ID that increments within each split. Lines must still be in file order."""
    return lines.withColumn("place", monotonically_increasing_id())


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under a path as file_name, line_no (only a sort key) and raw_text."""
    sort_key = struct("file_path", "block_start", "place").alias("line_no")
    file_name = export_name(col("file_path")).alias("file_name")
    return add_split_position(read_lines(spark.read, path)).select(
        file_name, sort_key, "raw_text"
    )


def export_name(file_path: Column) -> Column:
    """Extract the export name from a file's partition directory, falling back to its base name."""
    partition_value = _percent_decode(
        _percent_decode(regexp_extract(file_path, _PARTITION_DIR_PATTERN, 1))
    )
    base_name = _percent_decode(substring_index(file_path, "/", -1))
    return when(file_path.rlike(_PARTITION_DIR_PATTERN), partition_value).otherwise(
        base_name
    )


def assign_line_numbers(
    lines: DataFrame, condition: Column, columns: list[str]
) -> DataFrame:
    """Return file_name, line_no and `columns` for the lines that match `condition`.

    `lines` must be the unfiltered output of `add_split_position`. Non-matching lines are reduced
    to one count per split before the shuffle. A line number is the position within the split plus
    the line counts of the preceding splits, so no task has to process a whole file.
    """
    split_keys = ["file_path", "block_start"]
    line_counts = materialize(
        lines.groupBy(
            *split_keys, when(condition, struct("place", *columns)).alias("line")
        ).agg(F.min("place").alias("first_place"), count("*").alias("lines"))
    )
    export_path = regexp_replace("file_path", _PARTITION_DIR_PATTERN, "/$1")
    lines_before = F.sum("lines").over(
        Window.partitionBy(export_path).orderBy(*split_keys)
    ) - col("lines")
    split_offsets = (
        line_counts.groupBy(*split_keys)
        .agg(F.min("first_place").alias("first_place"), F.sum("lines").alias("lines"))
        .select(*split_keys, (lines_before + 1 - col("first_place")).alias("shift"))
    )
    return (
        line_counts.where(col("line").isNotNull())
        .join(split_offsets, split_keys)
        .select(
            export_name(col("file_path")).alias("file_name"),
            (col("line.place") + col("shift")).alias("line_no"),
            *[f"line.{name}" for name in columns],
        )
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
