"""Tests for streaming jobs that restart between batches and replay their last micro-batch."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest

from tests.support import assert_rows, create_feed_df, make_feed_record, utc
from tillhouse.errors import LakeError
from tillhouse.lake.bronze import HEADER
from tillhouse.lake.storage import read_gold
from tillhouse.streaming import landing, monitors
from tillhouse.streaming.layers import stream_feed_to_layers
from tillhouse.streaming.watch import Watch, await_all


@pytest.fixture
def watch(tmp_path) -> Watch:
    (tmp_path / "landing").mkdir()
    return Watch(str(tmp_path / "landing"), str(tmp_path / "checkpoint"))


def remove_last_commits(config: Watch) -> None:
    """Simulate a crash after the last batch is written but before its checkpoint commit."""
    for commits_dir in Path(config.checkpoint).glob("*/commits"):
        last_commit = max(
            commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)
        )
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_deliveries(
    spark, config: Watch, start_query: Callable, *batches: list[dict]
) -> None:
    """Run the streaming query after writing each batch, then rerun it to replay the last batch."""
    for records in batches:
        create_feed_df(spark, records).coalesce(1).write.mode("append").parquet(
            config.folder
        )
        await_all(start_query())
    remove_last_commits(config)
    replay_query = start_query()
    await_all(replay_query)
    assert replay_query.lastProgress.batchId == len(batches) - 1


def test_export_files_are_ingested_exactly_once_regardless_of_age(
    spark, watch, tmp_path
):
    paths = str(tmp_path / "bronze"), str(tmp_path / "quarantine")
    # Synthetic test data, including the malformed lines.
    files = {
        "first.csv": [HEADER, "1,A,B,2,,1.5,7,X", "1,A,B,2,,1.5,7,X", "", "1,A"],
        "header only.csv": [HEADER],
        "second one.csv": [HEADER, "1,A,B,,,1.5,7,X", "1,A,B,6 pcs,,1.5,7,X"],
    }
    # Each new file has a modification time one year earlier than the previous file.
    for year, (name, lines) in zip((2024, 2023, 2022), files.items()):
        Path(watch.folder, name).write_text("\n".join(lines))
        os.utime(Path(watch.folder, name), (utc(year, 1, 1).timestamp(),) * 2)
        await_all(landing.ingest_csv_exports(spark, watch, *paths))
    remove_last_commits(watch)
    await_all(landing.ingest_csv_exports(spark, watch, *paths))
    summary_df = landing.summarize_ingested_files(spark, *paths)
    assert_rows(summary_df, [("first.csv", 2, 1, 4), ("second one.csv", 1, 1, 0)])
    with pytest.raises(LakeError, match="new checkpoint"):
        landing.ingest_csv_exports(
            spark, Watch(watch.folder, str(tmp_path / "other")), *paths
        )


def test_feed_records_are_ingested_exactly_once(spark, watch, tmp_path):
    path = str(tmp_path / "bronze")
    original = make_feed_record(1, customerid=None)
    same_payload = make_feed_record(2, customerid=None)
    years_later = make_feed_record(3, batch_no=200, received_at=utc(2028, 1, 1))
    run_deliveries(
        spark,
        watch,
        lambda: landing.land_feed(spark, watch, path),
        [original, original, years_later],
        [original, same_payload],
    )
    bronze_df = landing.get_feed_records_table(spark, path).rows()
    assert_rows(
        bronze_df, [row.values() for row in (original, same_payload, years_later)]
    )


def test_marts_reflect_corrected_and_voided_lines(spark, watch, tmp_path):
    silver_path = str(tmp_path / "silver")
    gold_path = str(tmp_path / "gold")
    mart_names = ["sales_summary", "customer_segments"]
    run_deliveries(
        spark,
        watch,
        lambda: stream_feed_to_layers(spark, watch, silver_path, gold_path, mart_names),
        [
            make_feed_record(1, quantity=1000),
            make_feed_record(
                2, stockcode="B", customerid=8, invoicedate="15/01/2024 10:30"
            ),
            make_feed_record(9, stockcode="C", quantity=0),
        ],
        [
            make_feed_record(3, quantity=400, country=None),
            make_feed_record(4, stockcode="B", unitprice=None),
            make_feed_record(5, stockcode="C"),
        ],
    )
    marts = read_gold(spark, gold_path, mart_names)
    assert_rows(marts["sales_summary"], [(None, utc(2024, 3, 1), 1, 600.0, 600.0)])
    assert_rows(marts["customer_segments"], [(7, 1, 600.0, "Medium Value")])


def test_sales_over_one_day_late_are_routed_to_late_table(spark, watch, tmp_path):
    hourly_path = str(tmp_path / "hourly")
    late_path = str(tmp_path / "late")
    on_time_record = make_feed_record(1, received_at=utc(2024, 3, 16, 10, 30))
    late_record = make_feed_record(
        2, received_at=utc(2024, 3, 16, 10, 30, 0, 1), country=None
    )
    invalid_records = [
        make_feed_record(4, invoicedate=None),
        make_feed_record(5, unitprice=float("inf")),
    ]
    run_deliveries(
        spark,
        watch,
        lambda: monitors.monitor_hourly_sales(spark, watch, hourly_path, late_path),
        [on_time_record, late_record, *invalid_records],
        [on_time_record, late_record, make_feed_record(3, customerid=None)],
    )
    hour = utc(2024, 3, 15, 10)
    assert_rows(
        monitors.hourly_sales(spark, hourly_path),
        [(hour, "Norvale", 2, 4, 6.0, 0), (hour, None, 0, 0, 0.0, 1)],
    )
    assert_rows(
        landing.get_feed_records_table(spark, late_path).rows(), [late_record.values()]
    )


def test_quality_monitor_counts_redeliveries_but_each_violation_once(
    spark, watch, tmp_path
):
    path = str(tmp_path / "quality")
    bad_record = make_feed_record(
        1, stockcode=None, description=None, quantity=0, unitprice=float("nan")
    )
    run_deliveries(
        spark,
        watch,
        lambda: monitors.monitor_quality(spark, watch, path),
        [
            bad_record,
            bad_record,
            make_feed_record(2, received_at=utc(2024, 5, 1), invoicedate="soon"),
        ],
        [bad_record, make_feed_record(3, description="")],
    )
    assert_rows(
        monitors.read_daily_quality(spark, path),
        [
            (utc(2024, 3, 15).date(), 4, 2, 1, 1, 1, 1, 0),
            (utc(2024, 5, 1).date(), 1, 1, 0, 0, 0, 0, 1),
        ],
    )
