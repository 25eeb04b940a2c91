"""Test shard assignment against a reference that splits buckets one hash bit at a time."""

from collections import Counter, defaultdict

from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_native_plan,
    create_docs_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, list_data_files
from tillhouse.llm.sharding import (
    HASH_BITS,
    assign_shards,
    build_directory,
    hash_doc_id,
    write_shards,
)


def reference_split(
    rows: list[tuple[int, str, int]], max_bytes: int, prefix: str = ""
) -> list[tuple]:
    if len(rows) <= 1 or sum(size for _, _, size in rows) <= max_bytes:
        return [(doc_id, f"s{prefix}", len(prefix)) for doc_id, _, _ in rows]
    child_buckets = {
        prefix + bit: [row for row in rows if row[1][len(prefix)] == bit]
        for bit in "01"
    }
    return [
        row
        for child_prefix, child_rows in child_buckets.items()
        for row in reference_split(child_rows, max_bytes, child_prefix)
    ]


def test_only_oversized_buckets_split(spark, either_size):
    texts = {
        doc_id: "é" * (700 if doc_id % 9 == 0 else doc_id % 23) for doc_id in range(400)
    }
    docs = create_docs_df(spark, texts.items())
    rows = [
        (doc_id, f"{doc_hash:0{HASH_BITS}b}", len(texts[doc_id].encode()))
        for doc_id, doc_hash in docs.select("doc_id", hash_doc_id()).collect()
    ]
    sharded_df = assign_shards(docs, 1000)
    assert_native_plan(sharded_df)
    expected = reference_split(rows, 1000)
    assert_rows(sharded_df.select("doc_id", "shard_id", "shard_depth"), expected)
    assert max(depth for _, _, depth in expected) > 9


def test_uniform_sizes_produce_single_level_directory(spark):
    docs = create_docs_df(spark, ((doc_id, "copy") for doc_id in range(4000)))
    (level,) = build_directory(docs, 1500)
    assert level.slots.row_count == 2**level.depth


def test_only_single_row_shards_exceed_limit_with_edge_cases_and_hot_keys(
    spark, tmp_path
):
    hot_key_rows = [
        (doc_id, "x" * (1 + 37 * i % 290)) for i in range(30) for doc_id in (7, None)
    ]
    rows = [*EDGE_CASE_DOCS, *hot_key_rows]
    docs = with_conflicting_columns(
        create_docs_df(spark, rows), "shard_id", "slot", "_slot", "_bucket", "_source"
    )
    written_rows = write_shards(docs, str(tmp_path / "shards"), 300).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assert {
        row[name] for row in written_rows for name in ("slot", "_slot", "_source")
    } == {"clash"}
    sizes_by_shard = defaultdict(list)
    for row in written_rows:
        sizes_by_shard[row.shard_id].append(len((row.text or "").encode()))
    assert all(
        sum(sizes) <= 300 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert len(list_data_files(tmp_path / "shards")) == len(sizes_by_shard)


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        write_shards(create_docs_df(spark, []), str(tmp_path / "shards")).collect()
        == []
    )
