"""Pre-tokenization: split texts into words and symbols whose boundaries no token can cross."""

import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import normalizers

from tillhouse.errors import JobError
from tillhouse.llm import ragged
from tillhouse.llm.characters import (
    NUMBER,
    SPACE,
    classify_bytes,
    mark_run_starts,
    is_character_start,
)

# Suffixes that form one pre-token with a preceding apostrophe, in both supported configurations.
_CONTRACTIONS = [b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"]
# The two supported (normalizer, pre-tokenizer) configurations, as serialized in tokenizer files.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_BYTE_LEVEL_CONFIG = (None, _BYTE_LEVEL | {"use_regex": True})
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_WORD_LEVEL_CONFIG = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": _WORD_PATTERN,
                "behavior": "Removed",
                "invert": True,
            },
            _BYTE_LEVEL | {"use_regex": False},
        ],
    },
)

# Latin letters and general punctuation are already NFC, and `str.lower` matches the normalizer.
_NON_LATIN_PATTERN = re.compile(r"[^\x00-˿‐-⁞]")
_LOWERCASE_NORMALIZER = normalizers.Sequence(
    [normalizers.NFC(), normalizers.Lowercase()]
)


class Pretokens(NamedTuple):
    """Dictionary-encoded pre-tokens; `indices` past the end of `distinct` are special tokens."""

    distinct: pa.BinaryArray
    indices: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Splitter:
    """Pre-tokenizer that keeps each word's leading space, or lowercases and drops whitespace."""

    keeps_spaces: bool
    specials: tuple[str, ...]

    @classmethod
    def of(cls, spec: dict) -> "Splitter":
        """Build a splitter from a parsed tokenizer file."""
        config = (spec["normalizer"], spec["pre_tokenizer"])
        added_tokens = spec["added_tokens"]
        options = ("single_word", "lstrip", "rstrip", "normalized")
        if config not in (_BYTE_LEVEL_CONFIG, _WORD_LEVEL_CONFIG):
            raise JobError(
                "The tokenizer's normalizer or pre-tokenizer is not supported"
            )
        if any(token[option] for token in added_tokens for option in options):
            raise JobError("Only added tokens that match literally are supported")
        return cls(
            config == _BYTE_LEVEL_CONFIG,
            tuple(token["content"] for token in added_tokens),
        )

    def split(self, texts: pa.Array) -> Pretokens:
        """Split full texts into pre-tokens, mapping special token strings to their tokens."""
        longest_first = sorted(self.specials, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        split_texts = [special_pattern.split(text) for text in texts.to_pylist()]
        distinct, indices, offsets = self._split_plain(
            [segment for parts in split_texts for segment in parts[::2]]
        )

        special_indices = [
            len(distinct) + self.specials.index(token)
            for parts in split_texts
            for token in parts[1::2]
        ]
        special_offsets = ragged.lengths_to_offsets(
            [len(parts) // 2 for parts in split_texts]
        )
        first_segments = special_offsets + np.arange(len(special_offsets))
        indices = np.insert(
            indices, np.delete(offsets, first_segments), special_indices
        )
        return Pretokens(distinct, indices, offsets[first_segments] + special_offsets)

    def _split_plain(self, texts: list[str]) -> Pretokens:
        normalized = texts if self.keeps_spaces else map(_normalize_text, texts)
        data, offsets = ragged.from_strings(pa.array(normalized, pa.string()))
        char_classes = classify_bytes(data)
        starts = mark_run_starts(char_classes, offsets)
        is_text_start = np.zeros_like(starts)
        is_text_start[offsets] = True
        if self.keeps_spaces:
            _attach_spaces(starts, data, char_classes == SPACE, is_text_start)
        else:
            starts[:-1] |= (char_classes == NUMBER) & is_character_start(data)
        _join_contractions(starts, data, is_text_start)

        boundaries = np.flatnonzero(starts)
        pretokens = ragged.to_binaries(data, boundaries)
        positions = boundaries[:-1]
        if not self.keeps_spaces:
            is_non_space = char_classes[positions] != SPACE
            pretokens = pretokens.filter(is_non_space)
            positions = positions[is_non_space]
        encoded = pretokens.dictionary_encode()
        return Pretokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            positions.searchsorted(offsets),
        )


def _normalize_text(text: str) -> str:
    return (
        _LOWERCASE_NORMALIZER.normalize_str(text)
        if _NON_LATIN_PATTERN.search(text)
        else text.lower()
    )


def _attach_spaces(
    starts: np.ndarray,
    data: np.ndarray,
    is_whitespace: np.ndarray,
    is_text_start: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word, attaching it if it is a space."""
    is_run_end = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    is_prefix_space = is_run_end & (data[:-1] == ord(" "))
    starts[:-2] |= is_prefix_space
    starts[1:-1] &= ~is_prefix_space
    positions = np.flatnonzero(is_run_end & ~is_prefix_space)
    while not (at_char_start := is_character_start(data[positions])).all():
        positions[~at_char_start] -= 1
    starts[positions] = True


def _join_contractions(
    starts: np.ndarray, data: np.ndarray, is_text_start: np.ndarray
) -> None:
    after_apostrophe = np.flatnonzero((data == ord("'")) & starts[:-1]) + 1
    for suffix in _CONTRACTIONS:
        positions = after_apostrophe
        for offset, byte in enumerate(suffix):
            positions = positions[~is_text_start[positions + offset]]
            positions = positions[data[positions + offset] == byte]
        starts[positions], starts[positions + len(suffix)] = False, True
