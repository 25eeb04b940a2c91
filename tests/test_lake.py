"""Tests for ingestion, cleaning rules, the star schema and data mart publishing."""

import logging
import math
import random
from datetime import date

import pytest

from tests.support import (
    assert_rows,
    line,
    create_lines_df,
    collect_sorted_rows,
    session_settings,
    utc,
)
from tillhouse.errors import JobError
from tillhouse.lake import star
from tillhouse.lake.bronze import HEADER, ingest
from tillhouse.lake.marts import MARTS
from tillhouse.lake.silver import clean
from tillhouse.plans import publish
from tillhouse.quality.keys import check_referential_integrity
from tillhouse.sources import catalog

VALID_LINE = "100,A,MUG,2,15/03/2024 10:30,1.5,7,Norvale"


def test_ingest_preserves_text_and_quarantines_with_source_line_numbers(
    spark, tmp_path, caplog
):
    # The malformed lines are synthetic test data.
    malformed = {
        4: ('1,A,"open,1,,1,7,X', "bad_layout"),
        150: ("1,A,B,6 pcs,,x,7,X", "bad_quantity"),
        151: ('1,A,B,1,,"2,55",7,X', "bad_price"),
        300: ("1,A,B,1,,1,7.0,X", "bad_customer"),
    }
    overrides = {1: HEADER, 2: "", 3: ' c1,"","7"" TIN, a\\b ",,soon,,,', 99: HEADER}
    overrides |= {line_no: text for line_no, (text, _) in malformed.items()}
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    long_csv = "\r\n".join(
        overrides.get(line_no, VALID_LINE) for line_no in range(1, 301)
    )
    (exports_dir / "week 1+2.csv").write_text(long_csv, encoding="utf-8-sig")
    (exports_dir / "short.csv").write_text(f"{HEADER}\n,,,\n")

    paths = [str(tmp_path / name) for name in ("exports", "bronze", "quarantine")]
    small_partitions = session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": 2000}
    )
    with small_partitions, caplog.at_level(logging.INFO, "tillhouse"):
        bronze_df = ingest(spark, *paths)

    sparse_row = (" c1", None, '7" TIN, a\\b ', None, "soon", None, None, None)
    assert_rows(bronze_df, [sparse_row] + [tuple(line().values())] * 292)
    assert_rows(
        spark.read.parquet(paths[2]),
        [
            ("week 1+2.csv", line_no, *bad_record)
            for line_no, bad_record in malformed.items()
        ]
        + [("short.csv", 2, ",,,", "bad_layout")],
    )
    assert "293 rows accepted, 5 lines quarantined" in caplog.text


def test_clean_requires_non_null_keys_and_positive_quantity_and_price(spark):
    invalid_cases = [
        *({"invoiceno": None}, {"stockcode": None}, {"customerid": None}),
        *({"quantity": 0}, {"quantity": -1}, {"quantity": None}),
        *(
            {"unitprice": 0.0},
            {"unitprice": -1.0},
            {"unitprice": None},
            {"unitprice": math.nan},
        ),
    ]
    lines = [
        line(**{"invoiceno": str(i)} | overrides)
        for i, overrides in enumerate(invalid_cases)
    ]
    lines.append(line(description=None, invoicedate="soon", country=None))
    silver_df = clean(create_lines_df(spark, lines))
    assert_rows(silver_df, [("100", "A", "NO DESCRIPTION", 2, None, 1.5, 7, None, 3.0)])


@pytest.mark.parametrize("seed", [0, 1])
def test_deduplication_is_independent_of_row_order(spark, seed):
    lower_ranked_lines = [
        line(quantity=1, unitprice=99.0),
        line(unitprice=1.0, description="A"),
        line(unitprice=math.nan),
        line(description=None),
        line(description="mug", invoicedate="01/01/2020 00:00"),
        line(invoicedate="01/04/2024 00:00", customerid=1),
        line(invoicedate=None),
        line(customerid=8, country="A"),
        line(country="Ostria"),
        line(country=None),
    ]
    lines = [line(), line(), *lower_ranked_lines]
    random.Random(seed).shuffle(lines)
    expected_row = (
        "100",
        "A",
        "MUG",
        2,
        utc(2024, 3, 15, 10, 30),
        1.5,
        7,
        "Norvale",
        3.0,
    )
    assert_rows(clean(create_lines_df(spark, lines)), [expected_row])


def test_clean_drops_key_when_top_ranked_row_has_zero_price(spark):
    assert clean(
        create_lines_df(spark, [line(), line(quantity=9, unitprice=0.0)])
    ).isEmpty()


def test_dim_date_numbers_weekdays_from_sunday_and_uses_iso_weeks(spark):
    timestamps = ["05/12/2010 09:00", "01/01/2011 09:00", None]
    silver_df = clean(
        create_lines_df(
            spark, [line(invoiceno=f"{t}", invoicedate=t) for t in timestamps]
        )
    )
    assert_rows(
        star.dim_date(silver_df),
        [
            (
                date(2010, 12, 5),
                20101205,
                1,
                "Sunday",
                5,
                339,
                48,
                12,
                "December",
                4,
                2010,
            ),
            (
                date(2011, 1, 1),
                20110101,
                7,
                "Saturday",
                1,
                1,
                52,
                1,
                "January",
                1,
                2011,
            ),
        ],
    )


@pytest.fixture
def marts(spark) -> dict:
    lines = [line(quantity=1000), line(invoiceno="101", country=None)]
    return {
        name: build(clean(create_lines_df(spark, lines)))
        for name, build in MARTS.items()
    }


def test_publish_marts_replaces_existing_tables_and_views(spark, marts):
    catalog.ensure_database(spark, "published")
    catalog.create_view(spark, "published", "sales_summary", "SELECT 1 AS stale")
    catalog.save_tables(spark, "published", {"customer_segments": spark.range(1)})
    expected = [(7, 3.0, "Low Value"), (7, 1500.0, "High Value")]
    for _ in range(2):
        assert_rows(publish.publish_marts(spark, marts, "published"), expected)
    object_types = {
        "customer_metrics": "table",
        "customer_segments": "view",
        "sales_summary": "table",
    }
    assert catalog.list_objects(spark, "published") == object_types
    assert_rows(
        spark.table("published.sales_summary"),
        collect_sorted_rows(marts["sales_summary"]),
    )


def test_export_marts_fails_on_round_trip_mismatch(spark, marts, tmp_path, monkeypatch):
    original_read_csv = publish.read_csv
    monkeypatch.setattr(
        publish, "read_csv", lambda *args: original_read_csv(*args).limit(1)
    )
    with pytest.raises(JobError, match="do not read back"):
        publish.export_marts(spark, marts, str(tmp_path))
