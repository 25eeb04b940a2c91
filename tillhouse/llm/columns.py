"""Helpers for adding computed columns to a document DataFrame with an arbitrary schema."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tillhouse.session import add_library_to_worker_path

Model = TypeVar("Model")

# Bytes of text, or number of list elements, that a worker processes at a time.
SLICE_SIZE = 4_000_000

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on workers and limit Arrow batches to fit in one slice.

    An existing session limit is preserved. The limit matters because several copies of each text
    batch are held in off-heap memory.
    """
    add_library_to_worker_path(spark)
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, SLICE_SIZE * 3 // 4)


def sanitized_text() -> Column:
    """Return `text` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `frame`."""
    existing_names = {column.lower() for column in frame.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(frame: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = unique_column_name(frame, "_fields")
    staged_df = frame.withColumn(temp_col, struct)
    fields = {
        name: col(temp_col)[name] for name in staged_df.schema[temp_col].dataType.names
    }
    return staged_df.withColumns(fields).drop(temp_col)


def with_computed_columns(
    frame: DataFrame,
    source: Column,
    compute: Callable[[Model, pa.Array], dict[str, pa.Array | np.ndarray]],
    model: Model,
    schema: str,
) -> DataFrame:
    """Add columns by applying `compute(model, values)` to slices of a string or array column.

    The model is broadcast, so its size must not depend on the data. Only `source` is sent to
    Python, and there is no shuffle. The new columns replace existing columns of the same name.
    """
    prepare_workers(frame.sparkSession)
    broadcast_model = frame.sparkSession.sparkContext.broadcast(model)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in slices(batch):
                yield pa.record_batch(
                    compute(broadcast_model.value, values)
                ).to_struct_array()

    # Catalyst would inline a deterministic UDF into downstream filters and evaluate it twice.
    return with_struct_fields(
        frame, arrow_udf(compute_batches, schema).asNondeterministic()(source)
    )


def slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `SLICE_SIZE`, never splitting an individual value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    ends = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // SLICE_SIZE, prepend=-1))
    for start, end in pairwise([*starts, len(values)]):
        yield values[start:end]
