"""Pack documents into training sequences using online sum-of-squares bin packing.

A histogram counts the partly filled windows at each fill level. Each document is assigned to the
level, or to a new window, that minimises the sum of squared counts (Csirik et al., "On the
sum-of-squares algorithm for bin packing", 2006). This keeps gaps of many sizes available, so later
documents tend to fill a window exactly. Each task packs its own partition, with no shuffle.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.bpe import Codec
from tillhouse.llm.columns import prepare_workers, slices, sanitized_text

TOKEN_TYPE = np.dtype("<u4")

# Open windows are flushed once their total capacity reaches this many tokens, to bound task memory.
_OPEN_TOKENS = 2**24
_TOKENS_PER_BATCH = 2**20
_NUMBERS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
_PIECES = pa.schema(
    [*((name, pa.int64()) for name in _NUMBERS), ("tokens", pa.binary())]
)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, slack: int = 8
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and pack all ids into sequences of `capacity`.

    Returns one row per piece: its doc_id, `start` and `length` within the document's `doc_tokens`,
    its `sequence_id` and `offset` in it, and its `tokens` as little-endian 32-bit integers.

    A long document fills whole sequences first, and the remainder is packed as one piece. At the
    end of a partition, the emptiest windows are split to fill gaps larger than `slack` in the
    others. With `slack = capacity`, a document that fits in a sequence is never split, at the cost
    of more padding.

    A null or empty text yields only `end_id`. Every row is packed, including duplicates and rows
    with a null doc_id; other columns are ignored. Sequence ids are unique but not consecutive.
    """
    if capacity < 1 or slack < 0:
        raise ValueError("capacity must be positive, and slack must not be negative")
    prepare_workers(docs.sparkSession)
    codec = docs.sparkSession.sparkContext.broadcast(Codec.load(tokenizer))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = pack(_tokenize_batches(batches, codec.value, end_id), capacity, slack)
        windows_with_ids = enumerate(windows, TaskContext.get().partitionId() << 32)
        while window_batch := list(
            islice(windows_with_ids, _TOKENS_PER_BATCH // capacity + 1)
        ):
            yield _pieces_to_record_batch(window_batch)

    # Sort so that row order, and therefore packing, is deterministic across task retries.
    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    return sorted_texts.mapInArrow(pack_partition, from_arrow_schema(_PIECES))


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence_id with its unpadded `length`, piece `offsets` and `tokens`.

    A sequence is padded to `capacity`, unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(struct("offset", "tokens"))).alias("pieces"),
    )
    pad_length = when(bit_count("length") == 1, 0).otherwise(capacity - col("length"))
    pad_hex = lit(np.array(pad_id, TOKEN_TYPE).tobytes().hex())
    concatenated = aggregate("pieces.tokens", lit(b""), lambda acc, x: concat(acc, x))
    tokens = concat(concatenated, unhex(repeat(pad_hex, pad_length.cast("int")))).alias(
        "tokens"
    )
    return sequences.select(
        "sequence_id", "length", col("pieces.offset").alias("offsets"), tokens
    )


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first `length` tokens and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


def pack(
    documents: Iterable[Piece], capacity: int, slack: int
) -> Iterator[list[Piece]]:
    """Pack a stream of documents into windows, yielding each as soon as it is closed."""
    packer = _Packer(capacity)
    for piece in documents:
        while len(piece.ids) > capacity:
            head, piece = piece.cut(capacity)
            yield [head]
        if full_window := packer.place(piece._replace(ids=piece.ids.copy())):
            yield full_window
        if packer.open_windows * capacity >= _OPEN_TOKENS:
            yield from _fill_window_gaps(packer.drain(), capacity, slack)
    yield from _fill_window_gaps(packer.drain(), capacity, slack)


def choose_fill_level(counts: np.ndarray, size: int) -> int:
    """Return the fill level at which adding an item minimises the sum of squared counts.

    `counts` holds the number of open windows at each level from 0 to the capacity. Ties go to the
    highest level, and a result of 0 means opening a new window.
    """
    source_counts = counts[: len(counts) - size]
    source_delta = 1 - 2 * source_counts
    target_delta = 1 + 2 * counts[size:]
    source_delta[source_counts == 0] = np.iinfo(counts.dtype).max // 2
    # Neither empty nor full windows are counted.
    source_delta[0] = target_delta[-1] = 0
    return len(source_counts) - 1 - int((source_delta + target_delta)[::-1].argmin())


class _Packer:
    def __init__(self, capacity: int) -> None:
        self.open_windows = 0
        self._counts = np.zeros(capacity + 1, np.int32)
        self._windows: dict[int, list[list[Piece]]] = defaultdict(list)

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to a window, and return the window if it is now full."""
        level = choose_fill_level(self._counts, len(piece.ids))
        window = self._take(level) if level else []
        window.append(piece)
        level += len(piece.ids)
        if level == len(self._counts) - 1:
            return window
        self._windows[level].append(window)
        self._counts[level] += 1
        self.open_windows += 1
        return None

    def drain(self) -> deque[list[Piece]]:
        """Remove and return all open windows, fullest first."""
        levels = np.repeat(np.arange(len(self._counts)), self._counts)
        return deque(self._take(level) for level in levels[::-1].tolist())

    def _take(self, level: int) -> list[Piece]:
        self._counts[level] -= 1
        self.open_windows -= 1
        return self._windows[level].pop()


def _fill_window_gaps(
    windows: deque[list[Piece]], capacity: int, slack: int
) -> Iterator[list[Piece]]:
    """Fill gaps larger than `slack` in the first windows with tokens from the last windows."""
    while windows:
        window = windows.popleft()
        gap = capacity - sum(len(piece.ids) for piece in window)
        while gap > slack and windows:
            head, remainder = windows[-1].pop().cut(gap)
            window.append(head)
            gap -= len(head.ids)
            if len(remainder.ids):
                windows[-1].append(remainder)
            elif not windows[-1]:
                windows.pop()
        yield window


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], codec: Codec, end_id: int
) -> Iterator[Piece]:
    for batch in batches:
        encoded = chain.from_iterable(map(codec.encode, slices(batch["text"])))
        for doc_id, text_ids in zip(batch["doc_id"].to_pylist(), encoded):
            ids = np.append(text_ids.values.to_numpy(), end_id).astype(TOKEN_TYPE)
            yield Piece(doc_id, len(ids), 0, ids)


def _pieces_to_record_batch(windows: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows = []
    for sequence_id, window in windows:
        offset = 0
        for doc_id, doc_tokens, start, ids in window:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
    return pa.record_batch(list(zip(*rows)), _PIECES)
