"""Test that incremental updates match a full rebuild despite reordering, replays and interrupts."""

from pathlib import Path

import pytest

from tests.support import (
    assert_rows,
    list_data_files,
    create_feed_df,
    line,
    create_lines_df,
    make_feed_record,
    collect_sorted_rows,
    session_settings,
    utc,
)
from tillhouse.incremental import dimensions
from tillhouse.incremental.fact import refresh_fact
from tillhouse.lake.silver import clean
from tillhouse.lake.star import STAR_BUILDERS, dim_customer
from tillhouse.lake.storage import (
    SUMMARIES,
    monthly_silver,
    read_gold,
    store_gold_table,
    store_silver,
)
from tillhouse.quality.keys import check_referential_integrity
from tillhouse.settings import BLOCK_ROWS_CONF

JANUARY, FEBRUARY, APRIL = (f"15/0{month}/2024 10:30" for month in (1, 2, 4))

LINES = [
    line(stockcode="kept", invoicedate=JANUARY, customerid=1),
    line(stockcode="voided", invoicedate=FEBRUARY, customerid=2),
    line(stockcode="moved"),
    line(stockcode="corrected"),
]
RECORDS = [
    make_feed_record(1, stockcode="voided", quantity=0),
    make_feed_record(
        2, stockcode="moved", invoicedate=APRIL, customerid=8, country=None
    ),
    make_feed_record(3, stockcode="corrected", quantity=5),
    make_feed_record(4, stockcode="new", invoiceno="C9"),
    make_feed_record(5, stockcode="kept", customerid=None, quantity=0),
]
EXPECTED_MERGED_ROWS = [
    ("kept", 2, 1),
    ("moved", 2, 8),
    ("corrected", 5, 7),
    ("new", 2, 7),
]


def stop(*_args):
    raise InterruptedError


def assert_silver(spark, path: str, expected: list[tuple]) -> None:
    silver_df = monthly_silver(spark, path).rows()
    assert_rows(silver_df.select("StockCode", "Quantity", "CustomerID"), expected)


def assert_matches_full_rebuild(
    spark, silver_path: str, gold_path: str, table_names: list[str]
) -> None:
    for name, gold_df in read_gold(spark, gold_path, table_names).items():
        assert_rows(
            gold_df,
            collect_sorted_rows(
                SUMMARIES[name](monthly_silver(spark, silver_path).rows())
            ),
        )


@pytest.fixture
def small_blocks(spark, tmp_path) -> str:
    """Write a one-month silver table for 1000 customers in 100-row blocks and return its path."""
    lines = [
        line(invoiceno=str(number), customerid=number) for number in range(1000, 2000)
    ]
    with session_settings(spark, {BLOCK_ROWS_CONF: 100}):
        store_silver(
            create_lines_df(spark, lines), str(tmp_path / "silver"), partitioned=True
        )
    return str(tmp_path / "silver")


def test_refresh_fact_rewrites_only_changed_partitions(spark, tmp_path):
    silver_df = clean(create_lines_df(spark, LINES))
    fact_path = tmp_path / "fact_sales"
    store_gold_table(silver_df, str(tmp_path), "fact_sales", partitioned=True)
    files_before = list_data_files(fact_path)
    feed_df = create_feed_df(spark, [*RECORDS, make_feed_record(6, **LINES[0])])

    assert_rows(
        refresh_fact(feed_df, str(fact_path)),
        [
            (202401, 1, 1, 3.0, False),
            (202402, 1, 0, 0.0, True),
            (202403, 2, 2, 10.5, True),
            (202404, 0, 1, 3.0, True),
        ],
    )
    files_after = list_data_files(fact_path)
    assert {file.parts[0] for file in files_before & files_after} == {"month_id=202401"}
    assert not (fact_path / "month_id=202402").exists()
    assert refresh_fact(feed_df, str(fact_path)).where("changed").isEmpty()
    assert list_data_files(fact_path) == files_after


def test_merge_products_preserves_load_times_and_inserts_each_version_once(
    spark, tmp_path
):
    initial_df = clean(create_lines_df(spark, [line(), line(stockcode="gone")]))
    store_gold_table(initial_df, str(tmp_path), "dim_product", utc(2023, 1, 1))
    path = str(tmp_path / "dim_product")
    silver_df = clean(
        create_lines_df(spark, [line(), line(invoiceno="101", unitprice=1.75)])
    )
    for year, status in ((2024, "inserted"), (2025, "matched")):
        assert_rows(
            dimensions.merge_products(silver_df, path, utc(year, 1, 1)).drop(
                "description"
            ),
            [
                ("A", 1.5, "matched", utc(2023, 1, 1)),
                ("gone", 1.5, "kept", utc(2023, 1, 1)),
                ("A", 1.75, status, utc(2024, 1, 1)),
            ],
        )
    assert spark.read.parquet(path).count() == 3


def test_upsert_customers_stores_latest_country_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "customers")
    dimensions.store_current_customers(
        dim_customer(clean(create_lines_df(spark, LINES))), path
    )
    lines = [
        line(country="Zembla"),
        line(stockcode="B", country="Ostria", invoicedate=JANUARY),
        line(stockcode="C", customerid=1, country="Ostria", invoicedate=None),
        line(stockcode="D", customerid=9, country=None),
    ]
    silver_df = clean(create_lines_df(spark, lines))
    dimensions.upsert_customers(silver_df, path)
    files_before = list_data_files(Path(path))
    dimensions.upsert_customers(silver_df, path)
    assert list_data_files(Path(path)) == files_before
    customers_df = dimensions.current_customers(spark, path).rows()
    assert_rows(
        customers_df, [(1, "Norvale"), (2, "Norvale"), (7, "Zembla"), (9, None)]
    )
