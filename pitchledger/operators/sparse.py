"""Bloom filtering to exclude non-matching rows from a join's shuffle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.literals import identifier
from pitchledger.operators.skew import fits_broadcast

# Row limit for broadcast tables, whose rows each hold one or two numbers.
MAX_BROADCAST_ROWS = 2**21
# These give a false positive rate of about 2% while the filter is below its maximum size.
KEYS_PER_WORD = 6
BITS_PER_KEY = 3


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter stored as a broadcast table of 64-bit words. Null is a valid key.

    It only pre-filters rows for an exact join. Its size is capped, so the false positive rate
    rises beyond several million keys, but there are never false negatives.
    """

    words: DataFrame
    is_set: Column

    @classmethod
    def of(cls, keys: DataFrame) -> KeyBloomFilter:
        """Build a filter from ``keys``. Rows to filter need these columns with the same types."""
        num_words = min(keys.count() // KEYS_PER_WORD + 1, MAX_BROADCAST_ROWS)
        key_hash = f"xxhash64({', '.join(map(identifier, keys.columns))})"
        word_index = f"shiftrightunsigned({key_hash}, {6 * BITS_PER_KEY}) % {num_words}"
        bit_positions = (
            f"int(shiftright({key_hash}, {6 * n}) & 63)" for n in range(BITS_PER_KEY)
        )
        bitmask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        words = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({bitmask}) AS _bits")
        )
        return cls(
            F.broadcast(words),
            F.expr(f"_word = {word_index} AND (~_bits & ({bitmask})) = 0"),
        )

    @classmethod
    def if_useful(cls, rows: DataFrame, keys: DataFrame) -> KeyBloomFilter | None:
        """Build a filter, or return None if ``rows`` is broadcastable or the key types differ.

        Keys of different types would produce different hashes.
        """
        if fits_broadcast(rows) or rows.select(*keys.columns).dtypes != keys.dtypes:
            return None
        return cls.of(keys)

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return rows.join(self.words, self.is_set, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return rows whose keys are definitely not in the filter."""
        return rows.join(self.words, self.is_set, "left_anti")
