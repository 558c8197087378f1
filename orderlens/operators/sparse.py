"""Joins that minimize shuffling when most rows of a large table have no match."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from orderlens.operators.bloom import BloomFilter
from orderlens.operators.joins import union_by_name
from orderlens.operators.skew import MAX_BROADCAST_KEYS, skew_join


class SparseJoin:
    """Joins against a lookup table that is cheap to re-read, unique by key, and covers a small share of the keys.

    A small lookup table is broadcast. Otherwise a Bloom filter is broadcast, and only rows that pass it are shuffled.
    """

    def __init__(self, lookup_df: DataFrame, key: str) -> None:
        self._partners, self._key = lookup_df, key
        self._filter = (
            BloomFilter.of(lookup_df, xxhash64(key))
            if lookup_df.count() > MAX_BROADCAST_KEYS
            else None
        )

    @classmethod
    def to_keys(cls, rows: DataFrame, key: str) -> "SparseJoin":
        """Create a join against the distinct keys of `rows`."""
        return cls(rows.select(key).distinct(), key)

    def matched(self, rows: DataFrame) -> DataFrame:
        """Return the rows with a match in the lookup table (left semi join)."""
        return self._join(rows, "left_semi").select(*rows.columns)

    def unmatched(self, rows: DataFrame) -> DataFrame:
        """Return the rows with no match, including those with a null key (left anti join)."""
        return self._join(rows, "left_anti").select(*rows.columns)

    def extended(self, rows: DataFrame) -> DataFrame:
        """Return all rows with the lookup table's non-key columns, null where there is no match (left join)."""
        return self._join(rows, "left").select(
            *rows.columns, *self._partners.drop(self._key).columns
        )

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        if self._filter is None:
            return rows.join(broadcast(self._partners), self._key, how)
        candidates_df, unmatched_df = self._filter.split(rows, xxhash64(self._key))
        joined = skew_join(candidates_df, self._partners, self._key, how)
        return joined if how == "left_semi" else union_by_name([joined, unmatched_df])
