"""Scan-time filtering of a large table by a key set that is too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.sources.scratch import materialize

# A filter has at most 2 ** FILTER_BITS rows of 64 bits, regardless of the number of keys.
FILTER_BITS = 20
_NUM_HASHES = 3


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter built with DataFrame functions and broadcast as a table of bounded size.

    The false positive rate is about 1 in 2,000 at one million keys and 1 in 18 at ten million. The filter becomes less
    selective beyond that, so correctness must not depend on its selectivity.
    """

    words: DataFrame
    key_hash: Column

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a filter from the ``keys`` columns of ``df``, including nulls."""
        key_hash = F.xxhash64(
            *[F.col(name).try_cast(df.schema[name].dataType) for name in keys]
        )
        word_index, mask = _word_and_bits(key_hash)
        return cls(
            df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits")),
            key_hash,
        )

    def stored(self) -> BloomFilter:
        """Return a materialized copy of the filter for reuse across jobs."""
        return replace(self, words=materialize(self.words))

    def possible(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return self._join(df, "left_semi")

    def excluded(self, df: DataFrame) -> DataFrame:
        """Return the rows that definitely do not match, the complement of :meth:`possible`."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        word_index, mask = _word_and_bits(self.key_hash)
        might_contain = (self.words["_word"] == word_index) & (
            self.words["_bits"].bitwiseAND(mask) == mask
        )
        return df.join(F.broadcast(self.words), might_contain, how)


def _word_and_bits(key_hash: Column) -> tuple[Column, Column]:
    """Return the index of the key's 64-bit word in the filter and its bitmask within that word."""
    bit_positions = [
        F.shiftrightunsigned(key_hash, FILTER_BITS + 6 * i).bitwiseAND(63)
        for i in range(_NUM_HASHES)
    ]
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
        for position in bit_positions
    ]
    return key_hash.bitwiseAND(2**FILTER_BITS - 1), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), masks
    )
