"""Tests for column expressions: strict timestamp and CSV parsing, rounding and business rules."""

import csv
import math
from collections.abc import Callable
from datetime import date
from functools import partial
from itertools import product

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import assert_rows, session_settings, create_sheet_df, utc
from tillhouse.functions.columns import column, numeric_columns, string_columns
from tillhouse.functions.csv_fields import parse_as, split_fields
from tillhouse.functions.invoices import invoice_type, spend_segment
from tillhouse.functions.numbers import finite, is_positive, to_cents
from tillhouse.functions.times import (
    date_id,
    date_of_id,
    to_calendar_date,
    invoice_time,
    month_start,
)


def assert_maps(spark, transform: Callable[[Column], Column], cases: dict) -> None:
    input_df = create_sheet_df(spark, value=list(cases))
    assert_rows(input_df.select("value", transform(col("value"))), cases.items())


def test_invoice_time_parses_only_valid_zero_padded_timestamps(spark):
    invalid_inputs = [
        *(
            "29/02/2023 10:00",
            "31/04/2024 10:00",
            "12/13/2010 08:26",
            "01/01/0000 00:00",
        ),
        *(
            "1/3/2024 9:05",
            "15/03/2024 24:00",
            "15/03/2024 10:60",
            "15/03/2024 10:30:00",
        ),
        *(" 15/03/2024 10:30", "15/03/2024 10:30\n", "2024-03-15 10:30", "", None),
        *(
            "15/03/-2024 10:30",
            "15/03/+12024 10:30",
            "15/03/-024 10:30",
            "1/3/2024 9:05:00",
        ),
    ]
    valid_cases = {
        "29/02/2024 23:59": utc(2024, 2, 29, 23, 59),
        "01/03/1969 00:00": utc(1969, 3, 1),
    }
    assert_maps(spark, invoice_time, valid_cases | dict.fromkeys(invalid_inputs))


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kathmandu"])
def test_time_functions_are_independent_of_session_time_zone(spark, zone):
    timestamp = invoice_time(col("value"))
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        input_df = create_sheet_df(
            spark, value=["10/03/2024 02:30", "31/03/2024 23:59"]
        )
        assert_rows(
            input_df.select(
                timestamp, date_id(to_calendar_date(timestamp)), month_start(timestamp)
            ),
            [
                (utc(2024, 3, 10, 2, 30), 20240310, utc(2024, 3, 1)),
                (utc(2024, 3, 31, 23, 59), 20240331, utc(2024, 3, 1)),
            ],
        )


def test_date_of_id_returns_null_for_invalid_dates(spark):
    assert_maps(
        spark, date_of_id, {20240229: date(2024, 2, 29), 20230229: None, 5: None}
    )


def two_texts(line: Column) -> Column:
    return F.transform(split_fields(line, 2), lambda field: parse_as(field, "string"))


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    def parse_strict(text: str) -> list[str | None] | None:
        """Parse a two-field CSV line; return None unless it round-trips with valid quoting."""
        fields = next(csv.reader([text]))
        quoting_variants = [
            ['"' + field.replace('"', '""') + '"']
            + [field] * (not set(field) & set('",'))
            for field in fields
        ]
        well_formed = len(fields) == 2 and text in map(
            ",".join, product(*quoting_variants)
        )
        return [field or None for field in fields] if well_formed else None

    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('a,"\\', repeat=length)
    ]
    assert_maps(spark, two_texts, {text: parse_strict(text) for text in lines})


def test_split_fields_does_not_truncate_long_fields(spark):
    long_field = 'a "gift", ' * 50_000
    line = '1,"' + long_field.replace('"', '""') + '"'
    assert_maps(spark, two_texts, {line: ["1", long_field]})


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "int",
            {"+6": 6, "-007": -7, "2147483647": 2**31 - 1},
            ["2147483648", " 6", "6.0", ""],
        ),
        ("bigint", {"4294967296": 2**32}, ["9223372036854775808", "301234.0", "٧"]),
        (
            "double",
            {"2.55": 2.55, "-3": -3.0},
            ["2,55", "1e3", "NaN", "Infinity", "2.5d", ".5"],
        ),
    ],
)
def test_parse_as_accepts_only_plain_numbers(spark, kind, readable, unreadable):
    assert_maps(
        spark, partial(parse_as, kind=kind), readable | dict.fromkeys(unreadable)
    )


def test_to_cents_rounds_half_away_from_zero_despite_float_error(spark):
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        2.6749999999999994: 2.68,
        2.6749: 2.67,
        math.inf: math.inf,
    }
    assert_maps(spark, to_cents, cases)


def test_nan_is_neither_positive_nor_finite(spark):
    assert_maps(
        spark, is_positive, {1.0: True, 0.0: False, math.nan: False, None: False}
    )
    assert_maps(spark, finite, {-1.0: -1.0, math.nan: None, -math.inf: None})


def test_spend_segment_rounds_to_cents_before_applying_thresholds(spark):
    cases = {
        500.0: "Low Value",
        500.004: "Low Value",
        500.01: "Medium Value",
        1000.0000000001: "Medium Value",
        1000.01: "High Value",
    }
    spend_df = create_sheet_df(spark, spend=list(cases))
    assert_rows(spend_df.select("spend", spend_segment("spend")), cases.items())


def test_invoice_type_is_return_only_for_uppercase_c_prefix(spark):
    cases = {
        "C1": "Return",
        "c1": "Regular",
        " C1": "Regular",
        "1C": "Regular",
        "": "Regular",
    }
    assert_maps(spark, invoice_type, cases)


def test_column_helpers_select_by_type_and_handle_special_characters(spark):
    df = create_sheet_df(
        spark, **{"net.price": [1.5], "no `x`": ["a"], "day": [date(2024, 1, 1)]}
    )
    assert (numeric_columns(df), string_columns(df)) == (["net.price"], ["no `x`"])
    assert_rows(df.select(column("net.price"), column("no `x`")), [(1.5, "a")])
