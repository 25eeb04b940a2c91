"""Tests for the physical plan properties that determine job performance on large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import (
    LARGE_SCALE_CONF,
    data_dir,
    get_physical_plan,
    session_settings,
)
from tillhouse.lake.bronze import select_accepted_lines, ingest, parse_lines
from tillhouse.lake.inputs import compute_silver
from tillhouse.lake.marts import sales_summary
from tillhouse.lake.star import fact_sales
from tillhouse.lake.storage import monthly_silver, store_silver
from tillhouse.operators.joins import Lookup, lookup_join
from tillhouse.profiling import queries as profiling
from tillhouse.quality import queries as quality
from tillhouse.quality.audits import add_cleaning_outcome
from tillhouse.reports import queries as reports
from tillhouse.settings import BROADCAST_THRESHOLD_CONF, ROWS_PER_TASK_CONF
from tillhouse.sources.blocks import BlockTable
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_table


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.fixture(scope="module")
def stored_silver(spark, tmp_path_factory) -> BlockTable:
    path = str(tmp_path_factory.mktemp("lake") / "silver")
    store_silver(
        read_table(spark, data_dir("sf0.001"), "invoice_lines"), path, partitioned=True
    )
    return monthly_silver(spark, path)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written as Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


def test_cleaning_pushes_down_filters_and_partially_deduplicates_before_single_shuffle(
    spark,
):
    plan = get_physical_plan(compute_silver(spark, data_dir("sf0.001")))
    pushed_filters = re.search(r"PushedFilters: .*", plan).group()
    assert (
        "IsNotNull(customerid)" in pushed_filters
        and "GreaterThan(quantity,0)" in pushed_filters
    )
    assert count_plan_nodes(plan, "Exchange") == 1
    assert "row_number(), 1, Partial" in plan


def test_fact_sales_requires_no_shuffle(stored_silver):
    assert "Exchange" not in get_physical_plan(fact_sales(stored_silver.rows()))


def test_mart_refresh_prunes_partitions_and_columns(stored_silver):
    plan = get_physical_plan(sales_summary(stored_silver.read([202403])))
    assert re.search(r"PartitionFilters: .*202403", plan)
    assert "Description" not in plan


def test_csv_lines_are_parsed_once_without_shuffle(spark):
    lines_df = read_table(spark, data_dir("sf0.001"), "invoice_csv")
    plan = get_physical_plan(select_accepted_lines(parse_lines(lines_df)))
    assert plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan


def test_referential_integrity_scans_fact_table_once_without_joins(spark):
    plan = get_physical_plan(quality.referential_integrity(spark, data_dir("sf0.001")))
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (5, 1)


@pytest.mark.parametrize(
    "query", [profiling.top_values, reports.top_products_by_country]
)
def test_top_n_applies_partial_group_limit_before_shuffle(spark, query):
    assert "row_number(), 10, Partial" in get_physical_plan(
        query(spark, data_dir("sf0.001"))
    )


def test_global_product_ranking_avoids_single_partition(spark):
    plan = get_physical_plan(reports.product_revenue_share(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in plan


def test_ingestion_scans_source_files_once(spark, tmp_path, written_plans):
    # Synthetic test data, including the malformed line.
    (tmp_path / "export.csv").write_text("1,A,B,2,,1.5,7,X\n1,A")
    ingest(
        spark,
        *(str(tmp_path / name) for name in ("export.csv", "bronze", "quarantine")),
    )
    assert sum(count_plan_nodes(plan, "Scan text") for plan in written_plans) == 1


def test_cleaning_audit_shuffles_bronze_once(spark):
    with session_settings(spark, {BROADCAST_THRESHOLD_CONF: -1}):
        plan = get_physical_plan(
            add_cleaning_outcome(
                read_table(spark, data_dir("sf0.001"), "invoice_lines")
            )
        )
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, 1)


@pytest.mark.parametrize(
    "query", [profiling.rank_correlation, reports.star_revenue_rollup]
)
def test_hot_key_sampling_does_not_recompute_upstream_joins(
    spark, written_plans, query
):
    with session_settings(spark, {BROADCAST_THRESHOLD_CONF: -1}):
        query(spark, data_dir("sf0.001"))
    sample_plans = [plan for plan in written_plans if count_plan_nodes(plan, "Sample")]
    assert len(sample_plans) > 1 and not any("Join" in plan for plan in sample_plans)


def test_lookup_join_spreads_hot_key_from_single_partition_across_tasks(spark):
    skewed_df = materialize(
        spark.range(1000, numPartitions=1).withColumn("key", lit(0))
    )
    conf = LARGE_SCALE_CONF | {
        ROWS_PER_TASK_CONF: 50,
        "spark.sql.shuffle.partitions": 8,
    }
    with session_settings(spark, conf):
        joined_df = lookup_join(
            skewed_df, Lookup.of(spark.range(2).toDF("key")), ["key"], "inner"
        )
        partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert (
        len(partition_counts) > 3
        and sum(row["count"] for row in partition_counts) == 1000
    )
