"""Pre-filter rows by key before a shuffle, using a Bloom filter whose size is bounded for any number of keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of 64-bit words to broadcast. Expect a 1% false positive rate at five million keys.
SIEVE_WORDS = 1 << 20


class BloomFilter:
    """A Bloom filter over a DataFrame's ``keys``, stored as a table of 64-bit words.

    There are no false negatives, even for nulls, and equal keys always get the same result. False positives increase
    as the filter fills, so an exact check must follow. Keys must have the same types on both sides.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        key_hash = xxhash64(*keys)
        bit_positions = (
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (46, 52, 58)
        )
        bit_masks = (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in bit_positions
        )
        self._word = pmod(key_hash, lit(SIEVE_WORDS))
        self._bits = reduce(Column.bitwiseOR, bit_masks)
        self._words = df.groupBy(self._word.alias("_word")).agg(
            bit_or(self._bits).alias("_bits")
        )

    def marked(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether the filter might contain each row's key."""
        joined = df.join(broadcast(self._words), self._word == col("_word"), "left")
        might_contain = col("_bits").bitwiseAND(self._bits).eqNullSafe(self._bits)
        return joined.withColumn(name, might_contain).drop("_word", "_bits")

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self.marked(df, "_passes").filter("_passes").drop("_passes")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self.marked(df, "_passes").filter("NOT _passes").drop("_passes")
