"""A DataFrame-backed Bloom filter for pruning non-matching rows before a shuffle join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from pennantry.runtime import materialize_as_table

# Maximum number of 64-bit words (one per row), so the filter can always be broadcast. The false
# positive rate is about 2% with 10 million keys and 50% with 70 million.
WORDS = 2**21
BITS_PER_KEY = 3


class BloomFilter:
    """A Bloom filter on the integer ``keys`` of ``rows``, nulls included. Allows false positives."""

    def __init__(self, rows: DataFrame, *keys: str):
        digest = xxhash64(*(col(key).cast("long") for key in keys))
        self._word = pmod(digest, lit(WORDS))
        self._bits = _bits(digest)
        self._words = rows.groupBy(self._word.alias("_bloom_word")).agg(
            bit_or(self._bits).alias("_bloom_bits")
        )

    def store(self) -> None:
        """Materialize the filter, so that the Spark jobs that probe it don't each recompute it."""
        self._words = materialize_as_table(self._words)

    def possible(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self._probe(rows, "left_semi")

    def impossible(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._probe(rows, "left_anti")

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether each row's key might be in the filter."""
        might_contain = col("_bloom_word").isNotNull().alias(name)
        return (
            self._probe(rows, "left")
            .select("*", might_contain)
            .drop(*self._words.columns)
        )

    def _probe(self, rows: DataFrame, how: str) -> DataFrame:
        all_bits_set = col("_bloom_bits").bitwiseAND(self._bits) == self._bits
        word_matches = self._word == col("_bloom_word")
        return rows.join(broadcast(self._words), word_matches & all_bits_set, how)


def _bits(digest: Column) -> Column:
    """Build a key's bit mask from the digest's high bits, which the word index doesn't use."""
    mask = lit(0).cast("long")
    for index in range(1, BITS_PER_KEY + 1):
        position = shiftrightunsigned(digest, 64 - 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), position))
    return mask
