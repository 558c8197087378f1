"""Blocked Bloom filters, built and probed using only DataFrame functions.

Keys are 64-bit hashes. The upper bits select one 64-bit word of the filter and the lower bits select four bits
in that word. A filter is stored as a table of its non-zero words, so each probe is a single lookup.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
)

from orderlens.storage.scratch import checkpoint

# Cap the filter size because it is broadcast. Additional keys only increase the false positive rate.
MAX_WORDS = 2**20

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_HASH_BITS_PER_BIT = 6


def _word_index(key: Column, n_words: int) -> Column:
    return shiftrightunsigned(key, _BITS_PER_KEY * _HASH_BITS_PER_BIT) % n_words


def _bit_mask(key: Column) -> Column:
    positions = (
        shiftright(key, bit * _HASH_BITS_PER_BIT).bitwiseAND(63).cast("int")
        for bit in range(_BITS_PER_KEY)
    )
    return reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions),
    )


def _insert(word: Column, entry: Column) -> Column:
    """Merge an entry into a word, tracking bits set at least once (`seen`) and more than once (`again`)."""
    repeated_bits = when(entry["count"] > 1, entry["mask"]).otherwise(
        word["seen"].bitwiseAND(entry["mask"])
    )
    return struct(
        word["seen"].bitwiseOR(entry["mask"]).alias("seen"),
        word["again"].bitwiseOR(repeated_bits).alias("again"),
    )


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys that allows false positives but no false negatives."""

    words: DataFrame
    n_words: int

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter containing every key in `df`."""
        words = df.groupBy(_word_index(key, max_words).alias("_word")).agg(
            bit_or(_bit_mask(key)).alias("_bits")
        )
        return cls(checkpoint(words), max_words)

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: Column, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter containing the duplicate keys in `df`.

        All keys are inserted into a distributed filter, sized by row count, that tracks bits set more than once.
        Only those bits are kept, folded into at most `max_words` words. Duplicate keys are combined before the
        shuffle, so each word receives only a few entries regardless of key skew.
        """
        required_words = df.count() // _KEYS_PER_WORD + 1
        n_words = min(required_words, max_words)
        n_unfolded = n_words * -(-required_words // n_words)
        keys = df.select(key.alias("key"))
        entries = keys.groupBy(
            _word_index(col("key"), n_unfolded).alias("word"),
            _bit_mask(col("key")).alias("mask"),
        ).count()
        empty_word = struct(
            lit(0).cast("long").alias("seen"), lit(0).cast("long").alias("again")
        )
        repeated_bits = aggregate(
            collect_list(struct("mask", "count")), empty_word, _insert
        )["again"]
        unfolded_words = (
            entries.groupBy("word")
            .agg(repeated_bits.alias("again"))
            .filter(col("again") != 0)
        )
        folded_words = unfolded_words.groupBy(
            (col("word") % n_words).alias("_word")
        ).agg(bit_or("again").alias("_bits"))
        return cls(checkpoint(folded_words), n_words)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches, without a shuffle."""
        key_hash = col("_key")
        joined_df = df.withColumn("_key", key).join(
            broadcast(self.words),
            _word_index(key_hash, self.n_words) == col("_word"),
            "left",
        )
        might_contain = (
            col("_bits").bitwiseAND(_bit_mask(key_hash)).eqNullSafe(_bit_mask(key_hash))
        )
        return joined_df.filter(might_contain).select(*df.columns), joined_df.filter(
            ~might_contain
        ).select(*df.columns)
