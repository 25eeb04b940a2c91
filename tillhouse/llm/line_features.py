"""Language-independent line structure and repetition features for the quality classifier."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm import ragged
from tillhouse.llm.characters import (
    LETTER,
    NUMBER,
    OTHER,
    classify_bytes,
    is_character_start,
)
from tillhouse.llm.words import Words, split_on_whitespace

_SENTENCE_ENDS = pa.array(list(".!?\"'”»。！？"))
_MAX_SHORT_WORD_LENGTH = 3


class LineFeatures(NamedTuple):
    """The feature vector and length of each non-blank line, grouped into texts by `offsets`."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Extract features, roughly in [0, 1], for each non-blank line. `texts` must have no nulls."""
    raw_lines = pc.split_pattern(texts, "\n")
    trimmed = pc.utf8_trim_whitespace(raw_lines.flatten())
    is_non_blank = pc.binary_length(trimmed).to_numpy() > 0
    lines = trimmed.filter(is_non_blank)
    offsets = ragged.lengths_to_offsets(
        ragged.sum_segments(is_non_blank, raw_lines.offsets.to_numpy())
    )
    words = split_on_whitespace(lines)
    features = {
        "ends_sentence": pc.is_in(pc.utf8_slice_codeunits(lines, -1), _SENTENCE_ENDS),
        "starts_upper": pc.utf8_is_upper(pc.utf8_slice_codeunits(lines, 0, 1)),
        "repeated_line": _is_repeated(
            lines.dictionary_encode().indices.to_numpy(), offsets
        ),
        **_extract_word_features(words),
    }
    matrix = np.column_stack(
        [np.asarray(values, np.float32) for values in features.values()]
    )
    return LineFeatures(matrix, pc.utf8_length(lines).to_numpy(), offsets)


def _extract_word_features(words: Words) -> dict[str, np.ndarray]:
    vocabulary, indices, offsets = words
    word_counts = np.diff(offsets)
    line_ids = ragged.offsets_to_segment_ids(offsets)
    data, word_offsets = ragged.from_strings(vocabulary)
    char_classes = classify_bytes(data)
    is_char_start = is_character_start(data)
    word_lengths = ragged.sum_segments(is_char_start, word_offsets)
    letter_counts, digit_counts, symbol_counts = (
        ragged.sum_segments(is_char_start & (char_classes == char_class), word_offsets)
        for char_class in (LETTER, NUMBER, OTHER)
    )

    def average_per_line(per_distinct_word: np.ndarray | pa.Array) -> np.ndarray:
        return (
            ragged.sum_segments(np.asarray(per_distinct_word)[indices], offsets)
            / word_counts
        )

    def compute_adjacent_repeat_rate(keys: np.ndarray) -> np.ndarray:
        return (
            ragged.sum_segments(np.diff(keys, prepend=-1) == 0, offsets) / word_counts
        )

    word_keys = line_ids << 32 | indices
    bigram_keys = (
        line_ids << 32 | (word_keys + np.roll(word_keys, 1) * 0x9E3779B1) & 0xFFFFFFFF
    )
    return {
        "brevity": 1 / np.sqrt(word_counts),
        "word_length": np.log(average_per_line(word_lengths)) / 3,
        "short_words": average_per_line(
            (word_lengths <= _MAX_SHORT_WORD_LENGTH) & (letter_counts > 0)
        ),
        "upper_case_words": average_per_line(
            pc.utf8_is_upper(vocabulary.cast(pa.string()))
        ),
        "capitalised_words": average_per_line(
            pc.utf8_is_title(vocabulary.cast(pa.string()))
        ),
        "words_without_letters": average_per_line(letter_counts == 0),
        "words_with_several_signs": average_per_line(symbol_counts > 1),
        "signs": average_per_line(symbol_counts / word_lengths),
        "numbers": average_per_line(digit_counts / word_lengths),
        "stuttered_words": compute_adjacent_repeat_rate(word_keys),
        "repeated_word_pairs": compute_adjacent_repeat_rate(np.sort(bigram_keys)),
    }


def _is_repeated(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    keys = ragged.offsets_to_segment_ids(offsets) << 32 | codes
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
