"""BPE encoder, based on forced-boundary splitting, and decoder.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so each such pair
in a text is a guaranteed token boundary. The fragments between boundaries are merged independently
as one batch, and their tokens are concatenated. Token IDs match the tokenizers library.

Each operator runs in a single pass with no shuffle. It preserves all rows, including duplicates,
and all columns except those replaced by its output columns.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm import ragged
from tillhouse.llm.columns import sanitized_text, with_computed_columns
from tillhouse.llm.merges import MERGED_AWAY
from tillhouse.llm.vocabulary import WORD_END, Vocabulary


def encode(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize the full `text` of each row into `ids`, using the given tokenizer file.

    No special tokens are added, but any that appear in the text are encoded to their IDs. Null or
    empty text produces an empty array.
    """
    return with_computed_columns(
        docs_df,
        sanitized_text(),
        _encode_batch,
        Codec.load(tokenizer_path),
        "ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `ids` into a `decoded` text column, keeping special tokens.

    Null and unknown IDs are skipped, and null or empty `ids` produce an empty string. If the
    tokenizer file has no decoder, the token strings are joined with spaces.
    """
    return with_computed_columns(
        encoded_df,
        col("ids"),
        _decode_batch,
        Codec.load(tokenizer_path),
        "decoded string",
    )


def round_trip(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and then decode each text within a single Python worker."""
    schema = "ids array<int>, decoded string"
    return with_computed_columns(
        docs_df, sanitized_text(), _round_trip_batch, Codec.load(tokenizer_path), schema
    )


@dataclass(frozen=True)
class Codec:
    """A BPE vocabulary with a lookup table of the symbol pairs that are adjacent in any token."""

    vocabulary: Vocabulary
    joinable: np.ndarray

    @classmethod
    def load(cls, tokenizer_path: str) -> "Codec":
        """Load a tokenizer file and precompute its forced boundaries."""
        vocabulary = Vocabulary.load(tokenizer_path)
        token_bytes, offsets = ragged.from_strings(vocabulary.spellings)
        symbols = token_bytes.astype(np.int32)
        symbols[offsets[1:][vocabulary.ends_word] - 1] += WORD_END
        same_token = np.diff(ragged.offsets_to_segment_ids(offsets)) == 0
        joinable = np.zeros((2 * WORD_END, 2 * WORD_END), bool)
        joinable[symbols[:-1][same_token], symbols[1:][same_token]] = True
        return cls(vocabulary, joinable)

    def fragments(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return fragment offsets: the pre-token boundaries plus the forced boundaries."""
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[symbols[:-1], symbols[1:]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts to token IDs. Merges are applied once per distinct pre-token."""
        vocabulary = self.vocabulary
        words, indices, text_offsets = vocabulary.splitter.split(texts)
        symbols, offsets = vocabulary.letters(words)
        fragment_offsets = self.fragments(symbols, offsets)
        merged_ids = vocabulary.merges.apply(
            vocabulary.letter_ids[symbols], fragment_offsets
        )

        keep_mask = merged_ids != MERGED_AWAY
        special_ids = vocabulary.special_ids
        word_ids = np.concatenate([merged_ids[keep_mask], special_ids])
        word_lengths = np.concatenate(
            [ragged.sum_segments(keep_mask, offsets), np.ones_like(special_ids)]
        )
        lengths = word_lengths[indices]
        ids = word_ids[
            ragged.concat_ranges(
                ragged.lengths_to_offsets(word_lengths)[indices], lengths
            )
        ]
        return ragged.to_lists(ids, ragged.lengths_to_offsets(lengths)[text_offsets])

    def decode(self, lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token IDs to a string."""
        vocabulary = self.vocabulary
        ids = lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(vocabulary.names))
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        offsets = ragged.lengths_to_offsets(
            ragged.sum_segments(in_vocab, ragged.lengths_to_offsets(lengths))
        )
        if not vocabulary.decodes_to_bytes:
            return pc.binary_join(
                ragged.to_lists(vocabulary.names.take(ids[in_vocab]), offsets), " "
            )
        token_bytes = ragged.to_lists(vocabulary.spellings.take(ids[in_vocab]), offsets)
        texts = [
            raw.decode(errors="replace")
            for raw in pc.binary_join(token_bytes, b"").to_pylist()
        ]
        return pa.array(texts, pa.string())


def _encode_batch(codec: Codec, texts: pa.Array) -> dict:
    return {"ids": codec.encode(texts)}


def _decode_batch(codec: Codec, lists: pa.ListArray) -> dict:
    return {"decoded": codec.decode(lists)}


def _round_trip_batch(codec: Codec, texts: pa.Array) -> dict:
    ids = codec.encode(texts)
    return {"ids": ids, "decoded": codec.decode(ids)}
