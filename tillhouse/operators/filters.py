"""Bloom filters that drop rows before a shuffle if their key is definitely not in another table."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Filters are broadcast, so their size is capped at this many 64-bit words. Exceeding that capacity
# raises the false positive rate, which costs time but does not affect results.
MAX_WORDS = 2**20

_KEYS_PER_WORD = 3


def signature(*cols: Column | str) -> Column:
    """Return a 64-bit mask with up to three bits set, identical for equal values of equal types."""
    hash_value = xxhash64(lit("signature"), *cols)
    one = lit(1).cast("bigint")
    bit_positions = [
        shiftright(hash_value, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    return reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", one, pos) for pos in bit_positions],
    )


def has_bits(word: Column, mask: Column) -> Column:
    """Check whether all bits of `mask` are set in `word`."""
    return bitwise_not(word).bitwiseAND(mask) == 0


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter stored as a small table. Build and probe keys must have the same types."""

    on: list[str]
    word: Column
    words: DataFrame

    @classmethod
    def of(cls, keys: DataFrame, on: list[str], num_keys: int) -> "KeyFilter":
        """Build a filter from a materialized table of about `num_keys` keys. Nulls match nulls."""
        word_index = pmod(
            xxhash64(*on), lit(min(num_keys // _KEYS_PER_WORD + 1, MAX_WORDS))
        )
        words = keys.groupBy(word_index.alias("_word")).agg(
            bit_or(signature(*on)).alias("_bits")
        )
        return cls(on, word_index, words)

    def passed(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives, without shuffling `df`."""
        return self._joined(df, "left_semi")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, whose keys are definitely absent."""
        return self._joined(df, "left_anti")

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        might_contain = (self.word == col("_word")) & has_bits(
            col("_bits"), signature(*self.on)
        )
        return df.join(broadcast(self.words), might_contain, how)
