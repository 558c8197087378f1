"""Deterministic sampling with exact sample sizes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit, shiftright, xxhash64

from orderlens.operators.ranking import with_running_sums

_HASH_BITS = 64
_BLOCK_BITS = 13


def stratified_sample(
    df: DataFrame,
    stratum_col: str,
    id_col: str,
    sample_size: Callable[[Column], Column],
    seed: int = 0,
) -> DataFrame:
    """Sample exactly `sample_size(N)` of the N rows in each stratum and add their sampling `weight`.

    Rows with the smallest hashes of the unique `id_col` are selected, so the sample is independent of row order
    and partitioning. The hash range is split into 8,192 blocks to distribute a skewed stratum across the
    cluster, and blocks beyond the quota are pruned before sorting. Null is treated as its own stratum.
    """
    hashed = df.withColumns({"_draw": xxhash64(id_col, lit(seed)), "_n": lit(1)})
    block = shiftright("_draw", _HASH_BITS - _BLOCK_BITS)
    quota = least(sample_size(col("_n_total")), col("_n_total"))
    ranked = with_running_sums(
        hashed,
        ["_n"],
        ["_draw", id_col],
        block,
        [stratum_col],
        col("_n_before") < quota,
    )
    weight = col("_n_total") / quota
    return ranked.filter(col("_n_through") <= quota).select(
        *df.columns, weight.alias("weight")
    )
