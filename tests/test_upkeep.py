"""Tests for compaction, erasure and surrogate key invariants, including after interrupted runs."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit, sha2, when, xxhash64

from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_dir,
    list_data_files,
    line,
    create_lines_df,
    collect_sorted_rows,
    session_settings,
)
from tillhouse.incremental import queries, surrogates
from tillhouse.incremental.sql import DENORMALIZED_SALES
from tillhouse.lake.compaction import compact_table
from tillhouse.lake.silver import clean
from tillhouse.settings import BROADCAST_THRESHOLD_CONF
from tillhouse.sources.rewrites import StagedRewrite
from tillhouse.sources.tables import store


def stop(*_arguments, **_options):
    raise InterruptedError


def lose_folder_and_stop(rewrite: StagedRewrite, _files: int):
    store(rewrite.spark.range(0).withColumn("other", lit(0)), rewrite.path, "other")
    raise InterruptedError


def test_compaction_resizes_files_and_preserves_rows_after_failure(
    spark, tmp_path, monkeypatch
):
    path, target_bytes = tmp_path / "table", 100_000
    noise_col = when(col("id") % 7 > 0, sha2((col("id") % 9000).cast("string"), 256))
    ids_df = spark.range(10_001, numPartitions=40)
    source_df = ids_df.select(noise_col.alias("noise"), expr("id div 10000 AS part"))
    store(source_df, str(path), "part")
    untouched_files = list_data_files(path / "part=1")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StagedRewrite, "_publish", lose_folder_and_stop)
        compact_table(spark, str(path), target_bytes)
    compact_table(spark, str(path), target_bytes)

    assert_rows(spark.read.parquet(str(path)), collect_sorted_rows(source_df))
    sizes = [file.stat().st_size for file in (path / "part=0").glob("*.parquet")]
    assert len(sizes) > 1 and all(
        target_bytes / 4 <= size <= 2 * target_bytes for size in sizes
    )
    compacted_files = list_data_files(path)
    assert (
        compact_table(spark, str(path), target_bytes)
        .where("files_before != files_after")
        .isEmpty()
    )
    assert (
        list_data_files(path) == compacted_files
        and list_data_files(path / "part=1") == untouched_files
    )


def test_surrogate_keys_are_stable_and_contiguous(
    spark, tmp_path, monkeypatch, either_size
):
    gold_path = str(tmp_path)
    initial_lines = [line(stockcode="M"), line(stockcode="N", country=None)]
    new_lines = [line(customerid=1), line(invoiceno="7", stockcode="M", unitprice=2.0)]
    updated_silver_df = clean(create_lines_df(spark, initial_lines + new_lines))
    surrogates.load_keyed_star(clean(create_lines_df(spark, initial_lines)), gold_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(surrogates, "update_state", stop)
        surrogates.load_keyed_star(updated_silver_df, gold_path)
    fact_df = surrogates.load_keyed_star(updated_silver_df, gold_path)

    expected_keys = [
        ("100", "M", 2, 1),
        ("100", "N", 1, 2),
        ("100", "A", 3, 3),
        ("7", "M", 2, 4),
    ]
    assert_rows(fact_df.select(fact_df.columns[:4]), expected_keys)
    customer_dim, _ = surrogates.get_keyed_dimensions(spark, gold_path)
    customer_dim.add(updated_silver_df)
    customers_df = spark.read.parquet(str(Path(gold_path, "dim_customer"))).drop(
        "first_key"
    )
    assert_rows(customers_df, [(1, 7, None), (2, 7, "Norvale"), (3, 1, "Norvale")])


@pytest.mark.parametrize("colliding", [False, True])
def test_key_lookup_omits_text_columns_unless_fingerprints_collide(
    spark, tmp_path, monkeypatch, colliding
):
    join_schemas = []
    original_join = surrogates.lookup_join

    def join_spy(df, *args, **kwargs):
        join_schemas.append(df.schema.simpleString())
        return original_join(df, *args, **kwargs)

    monkeypatch.setattr(surrogates, "lookup_join", join_spy)
    if colliding:
        monkeypatch.setattr(
            surrogates, "_fingerprint", lambda version: xxhash64(version) * 0
        )
    silver_df = clean(
        create_lines_df(spark, [line(), line(stockcode="B", country=None)])
    )
    with session_settings(spark, {BROADCAST_THRESHOLD_CONF: -1}):
        fact_df = surrogates.load_keyed_star(silver_df, str(tmp_path))
    assert_rows(
        fact_df.select(fact_df.columns[:4]), [("100", "A", 2, 1), ("100", "B", 1, 2)]
    )
    assert ["description" in schema.lower() for schema in join_schemas] == [
        colliding
    ] * 2


def test_surrogate_key_join_matches_each_sale_to_correct_dimension_versions(spark):
    input_dir = data_dir("sf0.001")
    sales_df = queries.star_surrogate_keys(spark, input_dir).dropna(
        subset=surrogates.KEYED_FACT
    )
    assert_matches_sql(
        sales_df.drop("customer_key", "product_key"), DENORMALIZED_SALES, input_dir
    )
