"""Tests for shuffle volume when building and refreshing a partitioned lake."""

from tests.support import (
    assert_rows,
    line,
    create_lines_df,
    collect_sorted_rows,
    session_settings,
    shuffled_rows,
)
from tillhouse.lake.silver import clean
from tillhouse.lake.storage import store_silver
from tillhouse.settings import ROWS_PER_TASK_CONF


def test_partitioned_silver_deduplicates_hot_keys_before_single_shuffle(
    spark, tmp_path
):
    lines = [line(invoiceno=str(invoice_no)) for invoice_no in range(1000, 1500)]
    bronze_df = create_lines_df(
        spark, lines + [line(quantity=1 + i % 9) for i in range(2000)]
    )
    with session_settings(
        spark, {ROWS_PER_TASK_CONF: 1000}
    ), shuffled_rows() as shuffle_row_counts:
        silver_df = store_silver(bronze_df, str(tmp_path / "silver"), partitioned=True)
    assert [count for count in shuffle_row_counts if count > 200] == [501]
    assert_rows(silver_df, collect_sorted_rows(clean(bronze_df)))
