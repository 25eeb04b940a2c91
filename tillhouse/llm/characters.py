"""Classify UTF-8 bytes as letters, numbers, whitespace or other characters."""

from functools import cache

import numpy as np
import pandas as pd
from tokenizers import Regex
from tokenizers.normalizers import Replace

OTHER, LETTER, NUMBER, SPACE = range(4)

# Regex engines differ in Unicode version, so use the engine that tokenizer files are written for.
_CHAR_CLASS_REMOVERS = {
    LETTER: Replace(Regex(r"\p{L}"), ""),
    NUMBER: Replace(Regex(r"\p{N}"), ""),
    SPACE: Replace(Regex(r"\s"), ""),
}


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character each byte belongs to. The input must be valid UTF-8."""
    classes = np.frombuffer(
        bytearray(data).translate(_build_ascii_class_table()), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    utf32_bytes = data[non_ascii].tobytes().decode().encode("utf-32-le")
    indices, unique_codes = pd.factorize(np.frombuffer(utf32_bytes, "<u4"))
    non_ascii_classes = np.array(
        [_classify_code_point(code) for code in unique_codes.tolist()], np.uint8
    )[indices]
    classes[non_ascii] = non_ascii_classes[
        np.cumsum(is_character_start(data[non_ascii])) - 1
    ]
    return classes


def is_character_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return (data & 0xC0) != 0x80


def mark_run_starts(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each sequence or run of equal values, plus the end."""
    is_start = np.ones(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    is_start[offsets] = True
    return is_start


@cache
def _classify_code_point(code: int) -> int:
    matches = (
        char_class
        for char_class, remover in _CHAR_CLASS_REMOVERS.items()
        if not remover.normalize_str(chr(code))
    )
    return next(matches, OTHER)


@cache
def _build_ascii_class_table() -> bytes:
    return bytes(map(_classify_code_point, range(128))).ljust(256, b"\0")
