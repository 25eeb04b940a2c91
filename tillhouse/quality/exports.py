"""Schema drift checks on the headers and inferred types of the CSV export files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.csv_fields import is_decimal, parse_as, split_fields
from tillhouse.lake.bronze import get_bronze_fields, with_csv_fields
from tillhouse.operators.joins import Lookup, lookup_join
from tillhouse.schemas import BRONZE
from tillhouse.sources.scratch import materialize_with_metrics

# Each type can hold every value of the types before it.
_TYPE_WIDENING_ORDER = ["int", "bigint", "double", "string"]


def audit_headers(lines_df: DataFrame) -> DataFrame:
    """Compare each file's first non-empty line with the expected header and count later lines.

    Ingestion reads by position, so a file that is 'reordered' or 'different' would load values into
    the wrong columns. `line_no` is only used to order the lines within a file.
    """
    text = col("raw_text")
    header = col("header")
    names = col("names")
    first_line = min_by(text, when(text != "", col("line_no"))).alias("header")
    headers = Lookup.of(
        lines_df.groupBy("file_name")
        .agg(first_line)
        .withColumn("names", _fields(header))
    )
    is_data = (text != "") & (text != header)
    joined_df = lookup_join(lines_df, headers, ["file_name"])
    counts_df = joined_df.groupBy("file_name", "names").agg(
        greatest(count_if(text == header) - 1, lit(0)).alias("repeated_headers"),
        count_if(is_data).alias("data_lines"),
        count_if(is_data & (size(_fields(text)) != size(names))).alias("ragged_lines"),
    )

    expected = lit(list(BRONZE))
    matched = array_intersect(expected, names)
    misplaced = F.filter(
        expected, lambda name, index: ~name.eqNullSafe(get(names, index))
    )
    status = (
        when(size(matched) == 0, "absent")
        .when(names == expected, "ok")
        .when(sort_array(names) == sort_array(expected), "reordered")
        .otherwise("different")
    )
    return counts_df.select(
        "file_name",
        status.alias("status"),
        array_join(array_except(expected, names), ",").alias("missing_columns"),
        array_join(array_intersect(matched, misplaced), ",").alias("moved_columns"),
        (size(names) - size(matched)).alias("extra_fields"),
        *counts_df.columns[2:],
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer each column's narrowest type per file and overall; count non-empty values per file."""
    type_indexes = {
        name: _infer_type_index(field) for name, field in get_bronze_fields().items()
    }
    agg_exprs = [
        struct(count(name).alias("values"), F.max(name).alias("width")).alias(name)
        for name in type_indexes
    ]
    file_stats_df, overall_indexes = materialize_with_metrics(
        with_csv_fields(lines_df)
        .withColumns(type_indexes)
        .groupBy("file_name")
        .agg(*agg_exprs),
        {name: F.max(f"{name}.width") for name in type_indexes},
    )
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            col(f"{name}.values").alias("value_count"),
            _type_name_from_index(col(f"{name}.width")).alias("inferred_type"),
            _type_name_from_index(lit(overall_indexes[name]).cast("int")).alias(
                "overall_type"
            ),
        )
        for name in type_indexes
    ]
    return file_stats_df.select("file_name", inline(array(*column_stats)))


def _fields(line: Column) -> Column:
    return coalesce(split_fields(line), array())


def _infer_type_index(field: Column) -> Column:
    """Return the `_TYPE_WIDENING_ORDER` index of a field's narrowest type, or null if empty."""
    number = parse_as(field, "bigint")
    integer_index = when(number.try_cast("int").isNotNull(), 0).when(
        number.isNotNull(), 1
    )
    return when(is_decimal(field), integer_index.otherwise(2)).when(field != "", 3)


def _type_name_from_index(type_index: Column) -> Column:
    return coalesce(get(lit(_TYPE_WIDENING_ORDER), type_index), lit("string"))
