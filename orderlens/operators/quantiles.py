"""Exact quantiles for groups of any size.

Spark's built-in `percentile` holds all distinct values of a group in one task's memory. This module builds a
histogram and computes its cumulative counts in parallel, so a quantile becomes an ordinary aggregate:

    histogram(df, "price", keys=["shop"], block_width=100).groupBy("shop").agg(quantile("price", 0.5))
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, count, floor, lit, when

from orderlens.functions.columns import alias_columns
from orderlens.operators.ranking import with_running_sums


def histogram(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    block_width: float | None = None,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per key and non-null value, with row counts and the `extra` aggregates.

    `n` is the value's frequency, `n_through` the inclusive cumulative count, and `n_total` the key's non-null count.

    Values are split into ranges of `block_width` that are sorted independently. Omit it only for
    low-cardinality values, such as whole days.
    """
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("n"), *alias_columns(extra or {}))
    )
    if block_width is not None:
        return with_running_sums(
            counts, ["n"], [value_col], floor(col(value_col) / block_width), keys
        )
    window = Window.partitionBy(*keys)
    return counts.withColumns(
        {
            "n_through": F.sum("n").over(window.orderBy(value_col)),
            "n_total": F.sum("n").over(window),
        }
    )


def _quantile_position(size: Column, q: float) -> tuple[Column, Column, int]:
    """Return the exact position q * (size - 1) as (integer part, remainder, denominator)."""
    fraction = Fraction(q).limit_denominator(1_000_000)
    if not 0 <= fraction <= 1:
        raise ValueError(f"A quantile lies between 0 and 1, not at {q}.")
    scaled = (size - 1) * fraction.numerator
    index = call_function("div", scaled, lit(fraction.denominator))
    return index, scaled % fraction.denominator, fraction.denominator


def quantile(value_col: str, q: float) -> Column:
    """Aggregate a `histogram` to its `q` quantile, interpolating linearly between the two nearest values."""
    index, _, _ = _quantile_position(col("n_total"), q)
    _, remainder, denom = _quantile_position(F.max("n_total"), q)
    lower = F.min(when(col("n_through") > index, col(value_col))).cast("double")
    upper = F.min(when(col("n_through") > index + 1, col(value_col))).cast("double")
    return when(
        (remainder > 0) & (upper > lower),
        (lower * (denom - remainder) + upper * remainder) / denom,
    ).otherwise(lower)


def count_above_quantile(q: float) -> Column:
    """Aggregate a `histogram` to the number of rows strictly above its `q` quantile."""
    index, _, _ = _quantile_position(col("n_total"), q)
    is_above = col("n_through") - col("n") > index
    return coalesce(F.sum(when(is_above, col("n"))), lit(0))
