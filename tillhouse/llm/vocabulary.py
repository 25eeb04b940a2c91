"""A byte-level BPE tokenizer file, as the lookup tables that tasks work with."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from tillhouse.errors import JobError
from tillhouse.llm import ragged
from tillhouse.llm.merges import MergeRules
from tillhouse.llm.pretokens import Splitter

# A letter is a byte, plus this if the vocabulary marks word ends and the byte ends a word.
WORD_END = 256

# Byte-level vocabularies write these bytes as themselves, and the others from U+0100 upwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNSUPPORTED_OPTIONS = ["dropout", "continuing_subword_prefix", "ignore_merges"]


def get_tokenizer_path(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    if "TOKENIZER_DIR" not in os.environ:
        raise JobError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A few megabytes of tables, whatever the corpus. Executors need not see the file."""

    splitter: Splitter
    merges: MergeRules
    letter_ids: np.ndarray
    special_ids: np.ndarray
    # By id: the token as the file writes it, the bytes it stands for, and whether it ends a word.
    names: pa.StringArray
    spellings: pa.BinaryArray
    ends_word: np.ndarray
    decodes_to_bytes: bool

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Read a JSON file of the tokenizers library, refusing what could not be reproduced."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        decoder = spec["decoder"] and spec["decoder"]["type"]
        plain = model["type"] == "BPE" and not any(map(model.get, _UNSUPPORTED_OPTIONS))
        if not plain or decoder not in (None, "ByteLevel"):
            raise JobError(f"{path} is not a plain byte-level BPE tokenizer")

        specials = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ids = model["vocab"] | specials
        suffix = model["end_of_word_suffix"] or ""
        names = sorted(ids, key=ids.get)
        if ids[names[-1]] != len(names) - 1:
            raise JobError(f"The token ids of {path} have gaps")
        byte_of = _build_byte_decoder()
        alphabet = sorted(byte_of, key=byte_of.get)
        to_latin = str.maketrans(byte_of)
        spellings = [
            (
                name.encode()
                if name in specials
                else name.removesuffix(suffix).translate(to_latin).encode("latin-1")
            )
            for name in names
        ]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            splitter=Splitter.of(spec),
            merges=MergeRules(
                [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
            ),
            letter_ids=np.array(
                [ids[char + end] for end in ("", suffix) for char in alphabet]
            ),
            special_ids=np.array(list(specials.values()), np.int32),
            names=pa.array(names),
            spellings=pa.array(spellings),
            ends_word=np.array([name != name.removesuffix(suffix) for name in names]),
            decodes_to_bytes=decoder is not None,
        )

    def letters(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The letters of non-empty pre-tokens, and the offsets between the pre-tokens."""
        data, offsets = ragged.from_strings(words)
        letters = data.astype(np.int32)
        if self.ends_word.any():
            letters[offsets[1:] - 1] += WORD_END
        return letters, offsets


def _build_byte_decoder() -> dict[str, int]:
    hidden = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    visible = {chr(byte): byte for byte in _VISIBLE_BYTES}
    return visible | {chr(0x100 + place): byte for place, byte in enumerate(hidden)}
