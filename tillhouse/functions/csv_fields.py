"""Strict RFC 4180 field parsing for a single CSV line.

Spark's CSV reader is permissive: it accepts unclosed quotes and parses `1e3` or ` 6` as numbers.
Exports require strict validation, so their lines are split with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, replace, split, when

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_PATTERN = r'[^",]*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|{_UNQUOTED_PATTERN})'
_FIELD_CONTENT_PATTERN = (
    rf'"?+((?<="){_QUOTED_CONTENT_PATTERN}|{_UNQUOTED_PATTERN})"?+,'
)
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"


def split_fields(line: Column, num_fields: int | None = None) -> Column:
    """Split a line into fields without outer quotes; null on bad quoting or a wrong field count."""
    regex_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_CONTENT_PATTERN)
    )
    fields = when(line.contains('"'), regex_fields).otherwise(split(line, ","))
    quantifier = "*+" if num_fields is None else f"{{{num_fields - 1}}}"
    return when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){quantifier}\z"), fields
    )


def parse_as(field: Column, kind: str) -> Column:
    """Strictly parse a field as 'int', 'bigint', 'double' or 'string'; null if empty or invalid."""
    if kind == "string":
        return when(field != "", replace(field, lit('""'), lit('"')))
    is_number = is_decimal(field) if kind == "double" else field.rlike(_INTEGER_PATTERN)
    return when(is_number, field.try_cast(kind))


def is_decimal(field: Column) -> Column:
    """Check whether a field consists of digits with an optional sign and fractional part."""
    return field.rlike(_DECIMAL_PATTERN)
