"""Shingle sets, MinHash LSH bands, and odd sketches for estimating candidate pair similarity.

An odd sketch flips one bit for each MinHash value. Values that two sets share cancel in the XOR
of their sketches, so its population count measures only their difference, which makes the estimate
most precise at high similarity (Mitzenmacher, Pagh and Pham, "Efficient estimation for high
similarities using odd sketches", 2014).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from tillhouse.llm import ragged
from tillhouse.llm.words import split_on_whitespace

NUM_MINHASHES = 256
SKETCH_BITS = 1024

# Probability that a pair exactly at the threshold shares no band. It falls quickly above that.
_BAND_MISS_PROBABILITY = 1e-5
# How far below the threshold an estimate may fall and still pass, in MinHash standard deviations.
_MARGIN = 6
_SHINGLE_BATCH_SIZE = 256


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


_MINHASH_INDICES = np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)
_MULTIPLIERS = _mix64(_MINHASH_INDICES).astype(np.uint32) | 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (`shingle_words`) and Jaccard similarity threshold (`percent`) for matching.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than `shingle_words`
    is one shingle, and a text without words has none. Shingles are stored as 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent between 50 and 100"
            )

    @property
    def band_rows(self) -> int:
        """The maximum rows per LSH band that keep the miss rate within `_BAND_MISS_PROBABILITY`."""
        threshold = self.percent / 100
        return max(
            rows
            for rows in range(1, NUM_MINHASHES + 1)
            if (1 - threshold**rows) ** (NUM_MINHASHES // rows)
            <= _BAND_MISS_PROBABILITY
        )

    @property
    def least_estimate(self) -> float:
        """The minimum odd-sketch similarity estimate for a pair to be verified exactly."""
        threshold = self.percent / 100
        return threshold - _MARGIN * math.sqrt(
            threshold * (1 - threshold) / NUM_MINHASHES
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingles of each text."""
        words = split_on_whitespace(pc.ascii_lower(texts))
        counts = np.diff(words.offsets)
        width = self.shingle_words
        padding = np.maximum(width - counts, 0)
        hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        shingles = np.zeros(len(hashes) - width + 1, np.uint64)
        for shift in range(width):
            shingles = _mix64(shingles + hashes[shift : shift + len(shingles)])
        starts = ragged.lengths_to_offsets(counts + padding)[:-1]
        ends = starts + np.maximum(counts - width + 1, counts > 0)
        return [_sorted_unique(shingles[start:end]) for start, end in zip(starts, ends)]

    def sketch(self, texts: pa.Array) -> dict:
        """Compute each text's `n_shingles`, shingle set `digest`, LSH `bands` and odd `sketch`."""
        sets = self.shingle_sets(texts)
        signatures = _compute_minhashes(sets)
        rows = self.band_rows
        bands = (
            signatures[:, : NUM_MINHASHES // rows * rows]
            .reshape(len(sets), -1, rows)
            .sum(axis=2)
        )
        offsets = np.arange(len(sets) + 1) * bands.shape[1]
        return {
            "n_shingles": np.array([len(shingles) for shingles in sets], np.int64),
            "digest": pa.array(map(xxh3_128_digest, sets), pa.binary()),
            "bands": ragged.to_lists(bands.view(np.int64).ravel(), offsets),
            "sketch": _build_odd_sketches(signatures),
        }

    def full_sets(self, texts: pa.Array) -> dict:
        """Return each text's odd `sketch` and its `shingles` serialized as bytes."""
        sets = self.shingle_sets(texts)
        shingles = pa.array(
            [shingle_set.tobytes() for shingle_set in sets], pa.binary()
        )
        return {
            "sketch": _build_odd_sketches(_compute_minhashes(sets)),
            "shingles": shingles,
        }

    def shingle_lists(self, texts: pa.Array) -> dict:
        """Return each text's `shingles` as a list."""
        sets = self.shingle_sets(texts)
        offsets = ragged.lengths_to_offsets([len(shingles) for shingles in sets])
        return {
            "shingles": ragged.to_lists(np.concatenate(sets).view(np.int64), offsets)
        }

    def holds(self, probe: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Check exactly which candidates meet the Jaccard threshold with a non-empty probe set."""
        sizes = np.array([len(candidate) for candidate in candidates])
        flattened = np.concatenate(candidates)
        in_probe = probe.take(probe.searchsorted(flattened), mode="clip") == flattened
        intersection_sizes = ragged.sum_segments(
            in_probe, ragged.lengths_to_offsets(sizes)
        )
        return 100 * intersection_sizes >= self.percent * (
            len(probe) + sizes - intersection_sizes
        )


def estimate_similarity(probe: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity to each candidate from odd sketches stored as 64-bit words."""
    hamming_distances = np.bitwise_count(candidates ^ probe).sum(axis=1)
    parity_bias = np.maximum(1 - 2 * hamming_distances / SKETCH_BITS, 1 / SKETCH_BITS)
    return np.maximum(1 + SKETCH_BITS / (4 * NUM_MINHASHES) * np.log(parity_bias), 0)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _compute_minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute MinHash signatures, rehashing each minimum with the index of its hash function."""
    minima = np.full((len(sets), NUM_MINHASHES), np.iinfo(np.uint32).max, np.uint32)
    for set_minima, shingles in zip(minima, sets):
        hashes32 = shingles.astype(np.uint32)[:, None] | 1
        for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
            permuted = hashes32[start : start + _SHINGLE_BATCH_SIZE] * _MULTIPLIERS
            np.minimum(set_minima, permuted.min(axis=0), out=set_minima)
    return _mix64(_MINHASH_INDICES << 32 | minima)


def _build_odd_sketches(signatures: np.ndarray) -> pa.BinaryArray:
    bit_offsets = np.arange(len(signatures) + 1) * SKETCH_BITS
    bits = np.zeros(bit_offsets[-1], np.uint8)
    np.add.at(
        bits,
        (signatures % SKETCH_BITS).astype(np.int64) + bit_offsets[:-1, None],
        np.uint8(1),
    )
    return ragged.to_binaries(np.packbits(bits & 1), bit_offsets // 8)
