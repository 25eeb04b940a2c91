"""Tests for how reports handle ties, gaps and non-finite amounts."""

import math
from datetime import date

from tests.support import (
    assert_rows,
    data_dir,
    line,
    create_lines_df,
    collect_sorted_rows,
    utc,
)
from tillhouse.lake.marts import sales_summary
from tillhouse.lake.silver import clean
from tillhouse.reports import customers, products, returns, sales
from tillhouse.session import create_small_df
from tillhouse.sources.tables import read_table

DAY = date(2022, 5, 1)


def create_dated_sales_df(spark, amounts: list[tuple[int, float]]):
    """Create one sale on DAY per (customer ID, amount), reusing the ID as the stock code."""
    return create_small_df(
        spark,
        [(key, str(key), str(key), amount, DAY) for key, amount in amounts],
        "customer_id long, invoice_id string, stock_code string, total_amount double, "
        "full_date date",
    )


def test_tied_customers_get_equal_rfm_scores(spark):
    amounts = [(1, 0.1), (1, 0.2), (2, 0.3), (3, 5.0), (4, 5.0), (5, 9.0)]
    scores_df = customers.compute_rfm_scores(
        create_dated_sales_df(spark, [*amounts, (1, math.inf), (6, math.nan)])
    )
    assert_rows(
        scores_df.select("customer_id", "recency_score", "spend_score"),
        [(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 3), (5, 1, 5)],
    )


def test_revenue_share_ranks_at_cent_precision_and_skips_invalid_amounts(spark):
    amounts = [
        (1, 0.3),
        (2, 0.1),
        (2, 0.2),
        (3, 0.6),
        (3, math.nan),
        (4, math.inf),
        (5, -1.0),
    ]
    products_df = create_small_df(
        spark, [("1", "b"), ("1", "a")], "stock_code string, description string"
    )
    assert_rows(
        products.revenue_share(create_dated_sales_df(spark, amounts), products_df),
        [("3", None, 0.6, 1, 0.5), ("1", "a", 0.3, 2, 0.75), ("2", None, 0.3, 3, 1.0)],
    )


def test_segment_migration_counts_new_and_churned_customers(spark):
    historical_df = create_dated_sales_df(
        spark, [(1, 1000.0), (1, math.nan), (7, math.inf)]
    )
    assert_rows(
        customers.segment_migration(
            historical_df, clean(create_lines_df(spark, [line()]))
        ),
        [("Medium Value", "None", 1, 1000.0, 0.0), ("None", "Low Value", 1, 0.0, 3.0)],
    )


def test_monthly_growth_includes_months_without_sales(spark):
    timestamps = ["30/11/2023 10:00", "31/01/2024 10:00"]
    silver_df = clean(
        create_lines_df(
            spark, [line(invoiceno=ts, invoicedate=ts) for ts in timestamps]
        )
    )
    assert_rows(
        sales.monthly_growth(silver_df).drop("country"),
        [
            (date(2023, 11, 1), 3.0, None, None, 3.0),
            (date(2023, 12, 1), 0.0, 0.0, None, 3.0),
            (date(2024, 1, 1), 3.0, None, None, 3.0),
        ],
    )


def test_return_matches_sale_in_same_minute_but_not_later(spark):
    lines = [
        line(invoiceno="100"),
        line(invoiceno="99"),
        line(invoiceno="101", invoicedate="15/03/2024 10:31"),
        line(invoiceno="C1", quantity=-1),
        line(invoiceno="C2", quantity=-1, invoicedate="15/03/2024 10:29"),
        line(invoiceno="C3", quantity=-1, customerid=8),
    ]
    matched_df = returns.match_returns(create_lines_df(spark, lines))
    assert_rows(
        matched_df.select("return_invoice", "sale_invoice", "sale_time"),
        [
            ("C1", "99", utc(2024, 3, 15, 10, 30)),
            ("C2", None, None),
            ("C3", None, None),
        ],
    )


def test_net_revenue_deduplicates_lines_and_matches_sales_mart(spark):
    customer_sales = [line(), line(quantity=4), line(stockcode="free", unitprice=0.0)]
    guest_sales = [line(customerid=None, quantity=quantity) for quantity in (1, 6, 6)]
    refunds = [line(invoiceno="C1", quantity=quantity) for quantity in (-1, -2)]
    bronze_df = create_lines_df(spark, [*customer_sales, *guest_sales, *refunds])
    report_df = returns.net_revenue(bronze_df)
    assert_rows(report_df, [(date(2024, 3, 1), "Norvale", 6.0, 9.0, 3.0, 12.0)])

    bronze_df = read_table(spark, data_dir("sf0.01"), "invoice_lines")
    revenue_df = returns.net_revenue(bronze_df).where("customer_sales > 0")
    mart_df = sales_summary(clean(bronze_df)).selectExpr(
        "date(Month)", "Country", "Revenue"
    )
    assert_rows(
        revenue_df.select("month_start", "country", "customer_sales"),
        collect_sorted_rows(mart_df),
    )
