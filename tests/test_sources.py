"""Tests for CSV I/O, partitioned tables, scratch space and the catalog."""

import math
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor, spark_partition_id

from tests.support import assert_rows, data_dir, list_data_files, session_settings, utc
from tillhouse.errors import JobError, LakeError
from tillhouse.plans import queries
from tillhouse.plans.publish import publish_marts
from tillhouse.session import run_concurrently, create_small_df
from tillhouse.sources import catalog
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.files import read_marker, read_state, update_state, write_marker
from tillhouse.sources.partitioned import PartitionedTable
from tillhouse.sources.scratch import (
    materialize_with_cleanup,
    new_scratch_path,
    scratch_scope,
)
from tillhouse.sources.tables import clear_partition, row_counts, store


def test_csv_round_trip_preserves_values(spark, tmp_path):
    strings = [
        None,
        "",
        " ",
        " padded ",
        'a,"b"',
        '"',
        "back\\slash\\",
        "two\nlines\r\nand\rthree",
    ]
    strings += ["café \U0001f381", "null", "#hash", "\ttab"]
    numbers = [None, math.nan, math.inf, 0.1 + 0.2, -1e-300, 2.5] * 2
    timestamps = [None, utc(2024, 2, 29, 23, 59, 59, 123456)] * 6
    rows = list(zip(strings, numbers, timestamps, strict=True))
    df = create_small_df(spark, rows, "text string, number double, time timestamp")
    write_csv(df, str(tmp_path / "out"))
    assert_rows(read_csv(spark, str(tmp_path / "out"), df.schema), rows)


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "lines.csv").write_text("code,units,price\nA,1,2.5\n")
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [("code", "string"), ("units", "int"), ("price", "double")]


def test_large_csv_is_split_into_partitions_when_multiline_is_disabled(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "number\n" + "".join(f"{n}\n" for n in range(2000))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        df = read_csv(spark, str(tmp_path), "number int", multi_line=False)
        partition_counts = df.groupBy(spark_partition_id()).count().collect()
    assert (
        len(partition_counts) > 3
        and sum(row["count"] for row in partition_counts) == 2000
    )


def test_read_state_falls_back_to_previous_state_after_partial_write(spark, tmp_path):
    path = str(tmp_path / "state")
    update_state(spark, path, kept=1, changed=1)
    (tmp_path / "state.0").write_text('{"serial": 2, "chan')
    assert read_state(spark, path)["changed"] == 1
    update_state(spark, path, changed=2)
    assert read_state(spark, path) == {"kept": 1, "changed": 2, "serial": 2}


def test_partial_or_missing_marker_reads_as_empty_string(spark, tmp_path):
    write_marker(spark, str(tmp_path / "whole"), "1 2 3")
    (tmp_path / "torn").write_text("1 2")
    markers = [
        read_marker(spark, str(tmp_path / name)) for name in ("whole", "torn", "absent")
    ]
    assert markers == ["1 2 3", "", ""]


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_paths(spark):
    def write_scratch_table() -> Path:
        scratch_path = new_scratch_path(spark)
        store(spark.range(1), scratch_path)
        return Path(scratch_path)

    unscoped_path = write_scratch_table()
    with scratch_scope(spark):
        scoped_paths = [
            write_scratch_table(),
            *run_concurrently(spark, write_scratch_table),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_path.exists()
    assert not any(path.exists() for path in scoped_paths)


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediate_data(spark):
    temp_paths = []

    def compute():
        temp_paths.append(new_scratch_path(spark))
        return store(spark.range(3), temp_paths[0])

    assert (
        materialize_with_cleanup(spark, compute).count() == 3
        and not Path(temp_paths[0]).exists()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=mock_context, conf={}))


def test_row_counts_include_empty_tables(spark):
    assert row_counts({"none": spark.range(0), "some": spark.range(3)}) == {
        "none": 0,
        "some": 3,
    }


@pytest.fixture
def tens(spark, tmp_path) -> PartitionedTable:
    """Create a table of IDs 0 to 29, partitioned by floor(id / 10)."""
    path = str(tmp_path / "tens")
    table = PartitionedTable(
        spark, path, {"id": "bigint"}, "ten", floor(col("id") / 10)
    )
    table.create(spark.range(30))
    return table


def test_replace_keys_rewrites_only_affected_partitions(spark, tens):
    untouched_files = {
        file for file in list_data_files(Path(tens.path)) if file.parts[0] == "ten=0"
    }
    tens.replace_keys(spark.range(10, 22), spark.range(35, 37), [1, 2, 3])
    assert_rows(tens.rows(), [(key,) for key in [*range(10), *range(22, 30), 35, 36]])
    assert untouched_files <= list_data_files(Path(tens.path))
    assert not Path(tens.path, "ten=1").exists()


def test_recover_completes_replacement_interrupted_after_partition_delete(
    spark, tens, monkeypatch
):
    def clear_partition_and_fail(table, _df, _partitions):
        clear_partition(table.read(), {table.partition: 1})
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_publish", clear_partition_and_fail)
        tens.replace_keys(spark.range(10, 12), spark.range(0), [1])
    assert tens.rows().count() == 20
    tens.recover()
    assert_rows(tens.rows(), [(key,) for key in range(30) if key not in (10, 11)])


def test_append_ignores_uncommitted_output_from_killed_job(spark, tens):
    stale_task_dir = f"{tens.path}/_temporary/0/task_202501020200_0001_m_000000"
    store(spark.range(30, 32), f"{stale_task_dir}/ten=3")
    tens.append_missing(spark.range(28, 34), ["id"], [2, 3])
    assert_rows(tens.rows(), [(key,) for key in range(34)])


def test_overwrite_rejects_unpartitioned_table(spark, tens):
    store(spark.range(30), tens.path)
    with pytest.raises(LakeError, match="not stored by ten"):
        tens.overwrite(spark.range(5), [0])


def create_database(spark) -> str:
    name = f"shop_{uuid.uuid4().hex}"
    catalog.ensure_database(spark, name)
    return name


def test_inventory_lists_only_target_database_and_restores_current_database(spark):
    database = create_database(spark)
    other_database = create_database(spark)
    empty_df = create_small_df(spark, [], "Sold timestamp_ntz, Code string")
    catalog.save_tables(spark, database, {"some": spark.range(3), "nothing": empty_df})
    catalog.save_tables(spark, other_database, {"elsewhere": spark.range(1)})
    spark.range(1).createOrReplaceTempView("passing")
    assert_rows(
        catalog.build_inventory(spark, database),
        [
            ("some", "id", 1, "bigint", 3),
            ("nothing", "sold", 1, "timestamp", 0),
            ("nothing", "code", 2, "string", 0),
        ],
    )
    assert spark.catalog.currentDatabase() == "default"
    assert spark.catalog.dropTempView("passing")


def test_inventory_includes_unreadable_view(spark):
    database = create_database(spark)
    catalog.save_tables(spark, database, {"gone": spark.range(1)})
    catalog.create_view(spark, database, "broken", f"SELECT * FROM {database}.gone")
    spark.sql(f"DROP TABLE {database}.gone")
    assert_rows(
        catalog.build_inventory(spark, database), [("broken", None, None, None, None)]
    )


def test_publish_overwrites_files_from_interrupted_run_or_lost_catalog(spark, tmp_path):
    location = tmp_path / "bi tables"
    (location / "customer_metrics" / "_temporary" / "0").mkdir(parents=True)
    mart_df = create_small_df(spark, [(7, 600.0)], "CustomerID long, TotalSpend double")
    for database in ("first_catalog", "first_catalog", "second_catalog"):
        view_df = publish_marts(
            spark, {"customer_metrics": mart_df}, database, str(location)
        )
        assert_rows(view_df, [(7, 600.0, "Medium Value")])
    assert spark.read.parquet(str(location / "customer_metrics")).count() == 1


def test_catalog_queries_drop_temporary_databases(spark):
    databases_before = spark.catalog.listDatabases()
    queries.catalog_inventory(spark, data_dir("sf0.001"))
    assert spark.catalog.listDatabases() == databases_before


def test_reset_clears_only_target_database_and_preserves_external_files(
    spark, tmp_path
):
    database = create_database(spark)
    other_database = create_database(spark)
    external_df = store(spark.range(4), str(tmp_path / "files"))
    catalog.register_tables(spark, database, {"outside": str(tmp_path / "files")})
    catalog.save_tables(
        spark, other_database, {"kept": spark.range(2), "lost": spark.range(1)}
    )
    catalog.create_view(
        spark, database, "broken", f"SELECT * FROM {other_database}.lost"
    )
    spark.sql(f"DROP TABLE {other_database}.lost")

    assert_rows(
        catalog.reset_database(spark, database, witnesses=[other_database]),
        [
            (database, "outside", "table", 4, False),
            (database, "broken", "view", None, False),
            (other_database, "kept", "table", 2, True),
        ],
    )
    assert external_df.count() == 4
    assert catalog.reset_database(spark, database).isEmpty()


def test_reset_rejects_default_database_without_opt_in(spark):
    with pytest.raises(JobError, match="default"):
        catalog.reset_database(spark, "DEFAULT")
