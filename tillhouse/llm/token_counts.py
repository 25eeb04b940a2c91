"""Token counting with a fast path for pre-tokens that encode to a single token.

Most pre-tokens are already in the vocabulary, but that does not guarantee a single token, since
the merge order may segment the string differently. Each vocabulary entry is therefore encoded once
before the job, and those that yield one token are counted by lookup. Tasks apply BPE merges only
to the remaining pre-tokens.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from tillhouse.llm import ragged
from tillhouse.llm.columns import sanitized_text, with_computed_columns
from tillhouse.llm.merges import MERGED_AWAY
from tillhouse.llm.vocabulary import Vocabulary


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each full `text`, using the given tokenizer file.

    No special tokens are added, but one that appears in the text counts as a single token. Both
    counts are 0 for null or empty text. All rows, including duplicates, and all other columns are
    preserved.
    """
    with_size = docs.withColumn("n_bytes", octet_length(sanitized_text()).cast("long"))
    counter = TokenCounter.load(tokenizer_path)
    return with_computed_columns(
        with_size, sanitized_text(), TokenCounter.count, counter, "n_tokens long"
    )


@dataclass(frozen=True)
class TokenCounter:
    """A vocabulary and the subset of its entries verified to encode to a single token."""

    vocabulary: Vocabulary
    whole_tokens: pa.BinaryArray

    @classmethod
    def load(cls, tokenizer_path: str) -> "TokenCounter":
        """Load a tokenizer file and precompute which entries encode to a single token."""
        vocabulary = Vocabulary.load(tokenizer_path)
        entries = vocabulary.spellings.unique()
        return cls(
            vocabulary, entries.filter(_count_tokens_per_word(vocabulary, entries) == 1)
        )

    def count(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return `n_tokens` for each text. The input must not contain nulls."""
        words, indices, offsets = self.vocabulary.splitter.split(texts)
        counts = np.ones(len(words) + len(self.vocabulary.special_ids), np.int64)
        miss_indices = pc.indices_nonzero(
            pc.invert(pc.is_in(words, self.whole_tokens))
        ).to_numpy()
        counts[miss_indices] = _count_tokens_per_word(
            self.vocabulary, words.take(miss_indices)
        )
        return {"n_tokens": ragged.sum_segments(counts[indices], offsets)}


def _count_tokens_per_word(vocabulary: Vocabulary, words: pa.BinaryArray) -> np.ndarray:
    symbols, offsets = vocabulary.letters(words)
    merged = vocabulary.merges.apply(vocabulary.letter_ids[symbols], offsets)
    return ragged.sum_segments(merged != MERGED_AWAY, offsets)
