"""Test generic operators against brute-force results on skewed data, covering both code paths."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, struct

from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)
from tillhouse.operators.asof import asof_join
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import Lookup, lookup_join
from tillhouse.operators.periods import build_validity_periods
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.ranking import (
    flag_first_per_group,
    mode_per_group,
    add_running_totals,
)
from tillhouse.operators.sampling import sample_exact
from tillhouse.session import create_small_df
from tillhouse.settings import (
    BROADCAST_THRESHOLD_CONF,
    ROWS_PER_TASK_CONF,
    get_broadcast_threshold,
)
from tillhouse.sources.scratch import materialize


@pytest.fixture
def draw() -> random.Random:
    return random.Random(5)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = [1] * 40 + [2] * 12 + [3, 4, None] + [None] * 9
    skewed_df = create_small_df(
        spark, [(key, "row") for key in keys], "key int, label string"
    )
    lookup_df = create_small_df(
        spark, [(1, "a"), (1, "b"), (3, "c"), (None, "d")], "key long, tag string"
    )
    with session_settings(spark, LARGE_SCALE_CONF):
        joined_df = lookup_join(skewed_df, Lookup.of(lookup_df), ["key"], how)
        assert_rows(
            joined_df, collect_sorted_rows(skewed_df.join(lookup_df, "key", how))
        )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(0, 9000, numPartitions=30).select(lit(1).alias("key"))
    lookup = Lookup.of(spark.range(3).select(col("id").alias("key")))
    settings = LARGE_SCALE_CONF | {
        ROWS_PER_TASK_CONF: 300,
        "spark.sql.shuffle.partitions": 16,
    }
    with session_settings(spark, settings):
        joined_df = lookup_join(skewed_df, lookup, ["key"], "inner")
        partition_sizes = [
            row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 9000
    assert max(partition_sizes) <= 9000 / 4


def test_lookup_is_broadcast_only_when_size_is_within_threshold(spark):
    lookup = Lookup.of(
        spark.range(10).withColumn("note", struct(repeat(lit("x"), 1000)))
    )
    assert lookup.row_count == 10
    assert lookup.size_in_bytes > 10_000
    skewed_df = spark.range(20).select(lit(1).cast("bigint").alias("id"))
    for threshold, is_salted in (
        (lookup.size_in_bytes, False),
        (lookup.size_in_bytes - 1, True),
    ):
        with session_settings(
            spark, {BROADCAST_THRESHOLD_CONF: threshold, ROWS_PER_TASK_CONF: 5}
        ):
            assert (
                "_salt" in get_physical_plan(lookup_join(skewed_df, lookup, ["id"]))
            ) == is_salted


@pytest.mark.parametrize(("setting", "size"), [("-1", -1), ("99b", 99), ("2MB", 2**21)])
def test_get_broadcast_threshold_parses_size_units(spark, setting, size):
    with session_settings(spark, {BROADCAST_THRESHOLD_CONF: setting}):
        assert get_broadcast_threshold(spark) == size


def test_exact_quantiles_match_numpy(spark, draw, either_size):
    groups = {
        "hot": [draw.choice([1.0, draw.uniform(-50, 50)]) for _ in range(301)],
        None: [draw.random() for _ in range(40)],
        "single": [4.5],
        "constant": [0.1] * 6,
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_small_df(
        spark, [*rows, ("hot", None), ("blank", None)], "name string, x double"
    )
    probabilities = {"low": 0.0, "q1": 0.25, "half": 0.5, "p99": 0.99, "high": 1.0}
    expected = [
        (name, *np.quantile(values, list(probabilities.values())).tolist())
        for name, values in groups.items()
    ]
    assert_rows(exact_quantiles(df, ["name"], "x", probabilities), expected)


@pytest.mark.parametrize("group", [[], ["name"]])
def test_running_totals_accumulate_across_partitions(spark, draw, group):
    rows = [
        (draw.choice(["a", "a", "b", None]), index, draw.randint(-3, 9))
        for index in range(90)
    ]
    rows_by_group = defaultdict(list)
    for row in rows:
        rows_by_group[row[0] if group else "all"].append(row)
    expected = [
        (*row, running_total, sum(record[2] for record in group_rows))
        for group_rows in rows_by_group.values()
        for row, running_total in zip(
            group_rows, accumulate(record[2] for record in group_rows)
        )
    ]
    df = create_small_df(spark, rows, "name string, place int, amount long")
    with session_settings(spark, LARGE_SCALE_CONF):
        assert_rows(
            add_running_totals(df, ["place"], {"sum": col("amount")}, group), expected
        )


def test_flag_first_per_group_flags_only_one_tied_row(spark, either_size):
    rows = [("a", 1)] * 30 + [("a", 2)] * 5 + [("b", 3)]
    df = create_small_df(spark, rows, "key string, cost int")
    flagged_df = flag_first_per_group(df, ["key"], ["cost"], "first")
    unflagged_rows = [("a", 1, False)] * 29 + [("a", 2, False)] * 5
    assert_rows(flagged_df, [("a", 1, True), ("b", 3, True), *unflagged_rows])


def test_mode_per_group_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    rows = [(1, text) for text in ("b", "a", "b", "a", None, None, None)] + [(2, None)]
    df = create_small_df(spark, rows, "key int, text string")
    assert_rows(mode_per_group(df, ["key"], "text"), [(1, "a")])


def test_asof_join_matches_brute_force(spark, draw):
    def random_key() -> int | None:
        return draw.choice([1, 1, 1, 2, 3, None])

    rows = [(random_key(), draw.choice([*range(20), None])) for _ in range(60)]
    events = [
        (random_key(), draw.choice([*range(4, 20), None]), label) for label in range(50)
    ]

    def find_latest_event(row: tuple) -> tuple:
        candidates = [
            event
            for event in events
            if None not in (*event, *row) and event[0] == row[0]
        ]
        return max(
            (event[1:] for event in candidates if event[1] <= row[1]),
            default=(None, None),
        )

    joined_df = asof_join(
        create_small_df(spark, rows, "key int, at int"),
        create_small_df(spark, events, "key int, event_at int, label int"),
        ["key"],
        "at",
        "event_at",
    )
    assert_rows(joined_df, [(*row, *find_latest_event(row)) for row in rows])


def test_recurring_value_starts_new_validity_period(spark):
    observations = [(1, None), (2, "x"), (5, "x"), (6, "y"), (9, "x")]
    daily_df = create_small_df(
        spark,
        [("k", *row) for row in observations],
        "key string, day int, value string",
    )
    assert_rows(
        build_validity_periods(daily_df, "key", "day", "value"),
        [
            ("k", 1, None, 1, 2),
            ("k", 2, "x", 2, 6),
            ("k", 3, "y", 6, 9),
            ("k", 4, "x", 9, None),
        ],
    )


def test_connected_components_handles_long_chain_hub_and_pairs(spark, draw):
    vertices = draw.sample(range(10_000), 1000)
    chain = vertices[:600]
    hub = vertices[600:900]
    pairs = vertices[900:]
    groups = [chain, hub, *zip(pairs[::2], pairs[1::2])]
    edges = [
        *zip(chain, chain[1:]),
        *((hub[0], spoke) for spoke in hub),
        *groups[2:],
        (-1, -1),
    ]
    edges_df = create_small_df(spark, edges + edges[:50], "one int, other int")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        components_df = connected_components(edges_df)
    assert_rows(
        components_df,
        [(vertex, min(group), len(group)) for group in groups for vertex in group],
    )


def test_sample_is_exact_uniform_and_reproducible_regardless_of_partitioning(spark):
    df = materialize(spark.range(0, 20_000, numPartitions=5))
    sample = collect_sorted_rows(sample_exact(df, 2000, seed=1))
    assert len(set(sample)) == 2000
    assert all(
        150 < count < 250
        for count in Counter(row[0] // 2000 for row in sample).values()
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionNum": 1}):
        assert collect_sorted_rows(sample_exact(df, 2000, seed=1)) == sample
    assert collect_sorted_rows(sample_exact(df, 2000, seed=2)) != sample


def test_sample_treats_duplicates_independently_and_returns_all_rows_of_small_input(
    spark,
):
    binary_df = spark.range(1000).select((col("id") % 2).alias("side"))
    assert (
        30 < collect_sorted_rows(sample_exact(binary_df, 100, seed=0)).count((0,)) < 70
    )
    assert_rows(sample_exact(binary_df, 5000, seed=0), [(0,), (1,)] * 500)
