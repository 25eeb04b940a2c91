"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    create_docs_df,
    with_conflicting_columns,
    words,
)
from tests.support import LARGE_SCALE_CONF, assert_rows, session_settings
from tillhouse.llm.near_duplicates import drop_near_duplicates, near_duplicates
from tillhouse.llm.odd_sketches import SimilarityConfig, estimate_similarity
from tillhouse.settings import BROADCAST_THRESHOLD_CONF, ROWS_PER_TASK_CONF

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    return {tuple(tokens[start : start + shingle_size]) for start in starts}


def brute_force_near_duplicates(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    doc_shingles = [
        (doc_id, shingles(text, similarity.shingle_words)) for doc_id, text in rows
    ]
    groups = {doc_id: {doc_id} for doc_id, _ in doc_shingles}
    for (left_id, left), (right_id, right) in combinations(
        [doc for doc in doc_shingles if doc[0] is not None and doc[1]], 2
    ):
        intersection_size = len(left & right)
        if 100 * intersection_size >= similarity.percent * (
            len(left) + len(right) - intersection_size
        ):
            merged_group = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged_group, merged_group)
    return [
        (i, len(shingle_set), min(groups[i]), i == min(groups[i]))
        for i, shingle_set in doc_shingles
    ]


def replace_random_words(original: list[str], num_changes: int, seed: int) -> list[str]:
    positions = set(random.Random(seed).sample(range(len(original)), num_changes))
    return [
        f"new{seed}x{i}" if i in positions else word for i, word in enumerate(original)
    ]


def make_overlapping_corpus() -> list[tuple]:
    """Build a corpus with several kinds of overlap.

    Includes a group near the similarity threshold, a transitive chain of near-duplicates, exact
    duplicates, and documents that share a passage.
    """
    base, passage, chain_words = words(150, 1), words(90, 2), words(150, 3)
    texts = [replace_random_words(base, seed % 7, seed) for seed in range(90)]
    texts += [
        chain_words := replace_random_words(chain_words, 3, seed)
        for seed in range(100, 125)
    ]
    texts += [passage + words(25, seed) for seed in range(200, 260)]
    texts += [words(40, 4)] * 70
    random.Random(0).shuffle(texts)
    return [(7 * i - 300, " ".join(text)) for i, text in enumerate(texts)]


def test_odd_sketches_estimate_high_similarity_accurately():
    base = words(1000, 5)
    texts = [
        " ".join(replace_random_words(base, num_changes, num_changes))
        for num_changes in range(40)
    ]
    sketches = STRICT_SIMILARITY.sketch(pa.array([*texts, "nothing alike"]))[
        "sketch"
    ].to_pylist()
    bits = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)
    *estimates, unrelated_estimate = estimate_similarity(bits[0], bits)
    base_set, *_ = shingle_sets = [shingles(text, 3) for text in texts]
    errors = np.abs(
        np.array(estimates)
        - [len(base_set & s) / len(base_set | s) for s in shingle_sets]
    )
    assert errors[0] == 0 and errors.mean() < 0.025 and unrelated_estimate < 0.3


def test_verifies_candidate_pairs_exactly_at_threshold(spark):
    shingle_counts = [(1, 20), (2, 17), (3, 14)]
    docs = create_docs_df(
        spark,
        [(i, " ".join(map(str, range(count + 2)))) for i, count in shingle_counts],
    )
    expected = [(1, 20, 1, True), (2, 17, 1, False), (3, 14, 3, True)]
    assert_rows(near_duplicates(docs, STRICT_SIMILARITY), expected)


@pytest.mark.parametrize(
    "similarity, block_docs",
    [(STRICT_SIMILARITY, 1000), (STRICT_SIMILARITY, 4), (SimilarityConfig(), 9)],
)
def test_groups_match_brute_force_for_any_block_size(spark, similarity, block_docs):
    rows = make_overlapping_corpus()
    conf_overrides = {
        key: LARGE_SCALE_CONF[key]
        for key in (BROADCAST_THRESHOLD_CONF, ROWS_PER_TASK_CONF)
    }
    with session_settings(spark, conf_overrides if block_docs == 4 else {}):
        groups_df = near_duplicates(create_docs_df(spark, rows), similarity, block_docs)
    assert_rows(groups_df, brute_force_near_duplicates(rows, similarity))


def test_close_duplicates_and_shared_passage_skip_pairwise_block_comparison(
    spark, monkeypatch
):
    base, passage = words(600, 6), words(100, 7)
    texts = [replace_random_words(base, 1, seed) for seed in range(80)]
    texts += [passage + words(25, seed) for seed in range(300, 420)]
    rows = list(enumerate(map(" ".join, texts)))
    monkeypatch.setattr("tillhouse.llm.group_links._stray_tiles", pytest.fail)
    groups_df = near_duplicates(
        create_docs_df(spark, rows), STRICT_SIMILARITY, block_docs=16
    )
    assert_rows(groups_df, brute_force_near_duplicates(rows, STRICT_SIMILARITY))


def test_groups_match_brute_force_for_edge_case_rows(spark):
    normalization_rows = [
        (20, "ONE"),
        (21, "É b"),
        (22, "é\x0bB "),
        (23, "é b"),
        (24, "é\xa0b"),
        (None, "One"),
    ]
    rows = [
        *EDGE_CASE_DOCS,
        *normalization_rows,
        (25, f"{LONG_TEXT} and more"),
        (24, "Ünïcödé"),
        (26, "Ünïcödé"),
    ]
    docs = with_conflicting_columns(
        create_docs_df(spark, rows), "kept", "group", "sketch"
    )
    assert_rows(
        near_duplicates(docs, STRICT_SIMILARITY),
        brute_force_near_duplicates(rows, STRICT_SIMILARITY),
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs = with_conflicting_columns(
        create_docs_df(spark, [*EDGE_CASE_DOCS[:-1], (9, "one")]),
        "kept",
        "_row",
        "rows",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df,
        [(*row, *["clash"] * 5) for row in dict.fromkeys(EDGE_CASE_DOCS[:-1])],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_docs_df(spark, [])).collect() == []
