"""Joins that stay balanced under key skew.

Adaptive query execution (AQE) detects skewed partitions by compressed size. Rows with a hot key are often duplicates,
or near-duplicates when few columns are read, and compress extremely well. A partition holding a third of all rows
can then go undetected and run as a single task. Adding incompressible padding to each row makes partition size
track row count. This needs no statistics or extra pass, and handles any number of hot keys, including null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from orderlens.operators.joins import hide_partitioning

PADDING_COLUMNS = ("_ballast_1", "_ballast_2")

# Maximum number of distinct keys to broadcast.
MAX_BROADCAST_KEYS = 1_000_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_padding(rows: DataFrame) -> DataFrame:
    """Add `PADDING_COLUMNS`. Their values affect neither partitioning nor matches, so a retry can safely change them.

    Padding blocks predicate pushdown. Before a series of joins, add it once to the stored table.
    """
    return rows.withColumns(
        {
            name: xxhash64(lit(name), monotonically_increasing_id())
            for name in PADDING_COLUMNS
        }
    )


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that splits hot or null keys in `rows` across tasks.

    Spark still uses a broadcast join when `other` is small enough.
    """
    if PADDING_COLUMNS[0] not in rows.columns:
        return skew_join(with_padding(rows), other, on, how).drop(*PADDING_COLUMNS)
    key_aliases = {
        key: f"_partner_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    # Always true; it only stops the optimizer from pruning the padding columns before the shuffle.
    padding_condition = greatest(
        *PADDING_COLUMNS, xxhash64(*key_aliases.values())
    ) >= col(PADDING_COLUMNS[0])
    conditions = [
        *(col(key) == col(alias) for key, alias in key_aliases.items()),
        padding_condition,
    ]
    joined = hide_partitioning(rows).join(
        hide_partitioning(other.withColumnsRenamed(key_aliases)), conditions, how
    )
    return hide_partitioning(joined.drop(*key_aliases.values()))


def filter_by_keys(tables: Sequence[DataFrame], keys_df: DataFrame) -> list[DataFrame]:
    """Semi-join each table to materialized, distinct keys. Small key sets are broadcast to avoid a shuffle."""
    (key,) = keys_df.columns
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        return [table.join(broadcast(keys_df), key, "left_semi") for table in tables]
    return [skew_join(table, keys_df, key, "left_semi") for table in tables]
