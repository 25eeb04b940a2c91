"""Test that packing follows the sum-of-squares heuristic and preserves token IDs and positions."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_DOCS,
    create_docs_df,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan
from tillhouse.llm import packing
from tillhouse.llm.packing import (
    Piece,
    assemble_sequences,
    choose_fill_level,
    pack,
    pack_documents,
)
from tillhouse.llm.queries import BYTE_TOKENIZER
from tillhouse.llm.vocabulary import get_tokenizer_path


def documents(sizes: list[int]) -> list[Piece]:
    return [
        Piece(doc_id, size, 0, np.arange(size)) for doc_id, size in enumerate(sizes)
    ]


def unpack_token_ids(tokens: bytes) -> list[int]:
    return np.frombuffer(tokens, "<u4").tolist()


@given(st.lists(st.integers(0, 3), min_size=9, max_size=9), st.integers(1, 10))
def test_fill_level_minimizes_sum_of_squares(open_windows, size):
    counts = np.array([0, *open_windows, 0], np.int32)

    def compute_sum_of_squares(level: int) -> int:
        updated_counts = counts.copy()
        updated_counts[level] -= 1
        updated_counts[level + size] += 1
        return int((updated_counts[1:-1] ** 2).sum())

    candidate_levels = [
        level for level in range(11 - size) if level == 0 or counts[level]
    ]
    assert choose_fill_level(counts, size) == min(
        reversed(candidate_levels), key=compute_sum_of_squares
    )


@given(st.lists(st.integers(1, 40), max_size=60), st.sampled_from([0, 2, 16]))
def test_packs_each_token_into_exactly_one_window(sizes, slack):
    windows = list(pack(documents(sizes), 16, slack))
    assert all(0 < sum(len(piece.ids) for piece in window) <= 16 for window in windows)
    pieces = [piece for window in windows for piece in window]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    packed_tokens = sorted(
        (piece.doc_id, token_id) for piece in pieces for token_id in piece.ids.tolist()
    )
    assert packed_tokens == [
        (doc_id, token_id)
        for doc_id, size in enumerate(sizes)
        for token_id in range(size)
    ]
    if slack == 0:
        assert len(windows) == -(-sum(sizes) // 16)
    if slack == 16:
        assert len(pieces) == sum(-(-size // 16) for size in sizes)


def test_packing_is_efficient_without_splitting_documents():
    sizes = random.Random(1).choices(range(1, 200), k=20_000)
    assert sum(sizes) > 0.99 * 256 * len(list(pack(documents(sizes), 256, slack=256)))


def test_open_window_count_is_bounded(monkeypatch):
    monkeypatch.setattr(packing, "_OPEN_TOKENS", 160)
    stream = iter(documents([9] * 1000))
    next(pack(stream, 16, 0))
    assert len(list(stream)) == 990


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = [
        *EDGE_CASE_DOCS,
        *((100 + seed, prose(1 + seed % 9, seed)) for seed in range(60)),
    ]
    path = get_tokenizer_path(BYTE_TOKENIZER)
    docs = with_conflicting_columns(
        create_docs_df(spark, rows), "start", "offset", "tokens"
    )
    packed_df = pack_documents(docs, path, end_id=1, capacity=128)
    assert "Exchange" not in get_physical_plan(packed_df)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 0, 128).collect()
    }

    actual, offsets = Counter(), defaultdict(list)
    for piece in packed_df.collect():
        ids = unpack_token_ids(sequences[piece.sequence_id].tokens)[piece.offset :][
            : piece.length
        ]
        assert ids == unpack_token_ids(piece.tokens)
        indexed_tokens = enumerate(ids, piece.start)
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in indexed_tokens
        )
        offsets[piece.sequence_id] += range(piece.offset, piece.offset + piece.length)
    expected = Counter()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    assert actual == expected

    for sequence_id, row in sequences.items():
        assert sorted(offsets[sequence_id]) == list(range(row.length))
        padding = 0 if row.length.bit_count() == 1 else 128 - row.length
        assert unpack_token_ids(row.tokens)[row.length :] == [0] * padding


def test_empty_input_returns_no_pieces_and_invalid_capacity_raises(spark):
    docs = create_docs_df(spark, [])
    path = get_tokenizer_path(BYTE_TOKENIZER)
    assert pack_documents(docs, path, 1).collect() == []
    with pytest.raises(ValueError):
        pack_documents(docs, path, 1, capacity=0)
