"""Vectorised word splitting, dictionary-encoded so that each distinct word is processed once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillhouse.llm import ragged
from tillhouse.llm.characters import LETTER, NUMBER, classify_bytes, mark_run_starts


class Words(NamedTuple):
    """Dictionary-encoded words: `indices` into `distinct`, with `offsets` delimiting the texts."""

    distinct: pa.BinaryArray
    indices: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence."""
        return np.fromiter(map(xxh3_64_intdigest, self.distinct.to_pylist()), "u8")[
            self.indices
        ]

    def stems(self, length: int) -> "Words":
        """Truncate each word to `length` characters."""
        truncated = pc.utf8_slice_codeunits(self.distinct.cast(pa.string()), 0, length)
        encoded = truncated.cast(pa.binary()).dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.indices], self.offsets
        )

    def first_sightings(self) -> "Words":
        """Keep each word's first occurrence in the batch. Assumes indices follow that order."""
        num_seen = np.maximum.accumulate(np.insert(self.indices + 1, 0, 0))
        return Words(
            self.distinct, np.arange(len(self.distinct)), num_seen[self.offsets]
        )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    data, offsets = ragged.from_strings(texts)
    return _extract_words(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def extract_alphanumeric_words(texts: pa.Array) -> Words:
    """Extract runs of Unicode letters and numbers."""
    data, offsets = ragged.from_strings(texts)
    char_classes = classify_bytes(data)
    return _extract_words(
        data, offsets, (char_classes == LETTER) | (char_classes == NUMBER)
    )


def _extract_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    boundaries = np.flatnonzero(mark_run_starts(in_word, offsets))
    is_word = in_word[boundaries[:-1]]
    encoded = ragged.to_binaries(data, boundaries).filter(is_word).dictionary_encode()
    starts = boundaries[:-1][is_word]
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), starts.searchsorted(offsets)
    )
