"""Type-based column selection and helpers for schema-agnostic jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    get,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from tillhouse.functions.numbers import nan_to_null, total

_FLOAT_TYPES = (FloatType, DoubleType)


def quote_identifier(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, without treating dots as struct field access."""
    return col(quote_identifier(name))


def family(field: StructField) -> str:
    """Classify a field's type as 'numeric', 'categorical' (strings) or 'other'."""
    if isinstance(field.dataType, NumericType):
        return "numeric"
    return "categorical" if isinstance(field.dataType, StringType) else "other"


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [field.name for field in df.schema if family(field) == "numeric"]


def float_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which can hold NaN and infinity."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, _FLOAT_TYPES)
    ]


def string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if family(field) == "categorical"]


def type_name(field: StructField) -> str:
    """Return a field's SQL type name, normalizing 'timestamp_ntz' to 'timestamp'."""
    return field.dataType.simpleString().removesuffix("_ntz")


def column_with_nan_as_null(field: StructField) -> Column:
    """Return the field's column with NaN replaced by null."""
    value = column(field.name)
    return nan_to_null(value) if isinstance(field.dataType, _FLOAT_TYPES) else value


def stack(
    exprs: Mapping[str, Column], label_col: str, value_col: str, value_type: str
) -> Column:
    """Unpivot expressions into (label, value) rows to process many columns in a single pass."""
    structs = [struct(lit(name), expr.cast(value_type)) for name, expr in exprs.items()]
    return inline(
        array(*structs).cast(
            f"array<struct<{label_col}:string,{value_col}:{value_type}>>"
        )
    )


def checksum(df: DataFrame) -> Column:
    """Compute an order-independent checksum by summing row hashes."""
    return total(xxhash64(*map(column, df.columns)).cast("decimal(28,0)")).cast(
        "string"
    )


def bucket_index(value: Column, boundaries: Sequence) -> Column:
    """Count the boundaries <= `value` by binary search. They must be non-empty and ascending."""
    boundary_array = lit(list(boundaries))

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    steps = [2**power for power in reversed(range(len(boundaries).bit_length()))]
    return aggregate(lit(steps), lit(0), advance)
