"""Tests for validation, auditing, reconciliation and repair of data with known quality issues."""

import logging
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_rows,
    data_dir,
    line,
    create_lines_df,
    collect_sorted_rows,
    create_sheet_df,
    utc,
)
from tillhouse.lake import marts, star
from tillhouse.lake.inputs import read_historical_star
from tillhouse.lake.silver import clean
from tillhouse.lake.storage import read_gold
from tillhouse.quality.audits import audit_cleaning
from tillhouse.quality.columns import check_columns
from tillhouse.quality.keys import check_key_uniqueness, check_referential_integrity
from tillhouse.quality.reconcile import reconcile_layers
from tillhouse.quality.repair import repair_star
from tillhouse.quality.star import verify_star


def test_check_columns_reports_each_type_of_schema_drift(spark):
    drifted_df = create_sheet_df(
        spark, stock_code=["A", None], unit_price=[1, 2], Description=["a", ""]
    )
    assert_rows(
        check_columns(spark, {"dim_product": drifted_df}).drop("table_name"),
        [
            ("stock_code", "string", "string", 1, "ok"),
            ("description", "string", None, None, "missing"),
            ("unit_price", "double", "bigint", 0, "wrong_type"),
            ("created_date", "timestamp", None, None, "missing"),
            ("Description", None, "string", 0, "undeclared"),
        ],
    )


def test_audit_writes_all_rejected_rows_unchanged(spark, tmp_path):
    rejects = [
        (line(customerid=None, quantity=50), "null_key"),
        (line(), "duplicate"),
        (line(quantity=None, description=None), "duplicate"),
        (line(stockcode="B", quantity=-4, unitprice=0.0), "bad_quantity"),
        (line(stockcode="C", unitprice=None, invoicedate=None), "bad_price"),
        (line(stockcode="D", invoicedate="1/3/2024 9:05"), "bad_date"),
    ]
    bronze_df = create_lines_df(spark, [line(), *(row for row, _ in rejects)])
    assert_rows(
        audit_cleaning(bronze_df, f"{tmp_path}/rejects"),
        [
            ("null_key", 1, 50),
            ("duplicate", 2, 2),
            ("bad_quantity", 1, -4),
            ("bad_price", 1, 2),
            ("bad_date", 1, 2),
            ("loaded", 1, 2),
        ],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejects")
    assert_rows(rejected_df, [(*row.values(), outcome) for row, outcome in rejects])


def test_reconciliation_flags_months_missing_from_fact_or_mart(spark):
    lines = [
        line(invoiceno=month, invoicedate=f"15/0{month}/2024 10:30") for month in "345"
    ]
    silver_df = clean(create_lines_df(spark, [*lines, line(invoicedate=None)]))
    fact_df = star.fact_sales(silver_df.where("InvoiceNo != '4'"))
    mart_df = marts.sales_summary(silver_df.where("InvoiceNo != '5'"))
    assert_rows(
        reconcile_layers(silver_df, fact_df, mart_df),
        [
            (202403, 1, 1, 3.0, 3.0, 3.0, True),
            (202404, 1, 0, 3.0, 0.0, 3.0, False),
            (202405, 1, 1, 3.0, 3.0, 0.0, False),
        ],
    )


def test_reconciliation_distinguishes_floating_point_error_from_one_missing_row(spark):
    record = (
        clean(create_lines_df(spark, [line(quantity=1, unitprice=2.55)]))
        .first()
        .asDict()
    )
    silver_df = spark.range(4_000_000).withColumns(
        {name: lit(value) for name, value in record.items()}
    )
    for mart_input_df, should_agree in (
        (silver_df, True),
        (silver_df.where("id > 0"), False),
    ):
        report_df = reconcile_layers(
            silver_df, star.fact_sales(silver_df), marts.sales_summary(mart_input_df)
        )
        assert report_df.first().agrees is should_agree


def test_repaired_star_has_unique_keys_and_no_orphans(spark, tmp_path):
    broken = read_historical_star(spark, data_dir("sf0.001"))
    (missing_date_id,) = broken["fact_sales"].agg(F.min("date_id")).first()
    broken["dim_date"] = broken["dim_date"].where(col("date_id") != missing_date_id)
    assert not check_key_uniqueness(broken).isEmpty()

    repair_star(broken, str(tmp_path), utc(2025, 1, 2))
    repaired = read_gold(spark, str(tmp_path), star.STAR_BUILDERS)
    assert check_key_uniqueness(repaired).isEmpty()
    assert check_referential_integrity(repaired).where("problem = 'orphan'").isEmpty()
    assert [df.dtypes for df in repaired.values()] == [
        df.dtypes for df in broken.values()
    ]
    day = date.fromisoformat(str(missing_date_id))
    inferred_df = repaired["dim_date"].where(col("date_id") == missing_date_id)
    assert_rows(
        inferred_df.select("full_date", "month", "created_date"),
        [(day, day.month, utc(2025, 1, 2))],
    )
    assert set(collect_sorted_rows(repaired["fact_sales"])) <= set(
        collect_sorted_rows(broken["fact_sales"])
    )
