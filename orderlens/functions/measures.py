"""Shared aggregate expressions that keep metric definitions consistent across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, sqrt, when

from orderlens.functions.columns import ColumnOrName, as_column
from orderlens.functions.exact import (
    to_cents,
    from_cents,
    percent,
    ratio,
    divide_and_round,
)

# Holds the product of two longs without overflow or rounding.
WIDE_INTEGER = "decimal(38,0)"


def total(column: ColumnOrName) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def mean(column: ColumnOrName, digits: int | None = None) -> Column:
    """Return the exact mean of an integer column, ignoring nulls and rounding half to even if `digits` is given."""
    return ratio(F.sum(column), count(column), digits)


def rounded_mean(column: ColumnOrName) -> Column:
    """Return the mean of an integer column (e.g. cents), ignoring nulls and rounding half to even to an integer."""
    return divide_and_round(F.sum(column), count(column))


def sum_money(amount: ColumnOrName) -> Column:
    """Return the sum of a monetary column, exact to the cent, or 0 if all values are null."""
    return from_cents(total(to_cents(amount)))


def percent_where(condition: Column, digits: int | None = None) -> Column:
    """Return the percentage of rows where `condition` is true, excluding rows where it is null."""
    return percent(count_if(condition), count(condition), digits)


def late_pct(digits: int | None = None) -> Column:
    """Return the percentage of late orders, excluding rows where `Is_Late` is null."""
    return percent_where(col("Is_Late") == 1, digits)


def on_time_pct(digits: int | None = None) -> Column:
    """Return the percentage of on-time orders, excluding rows where `Is_Late` is null."""
    return percent_where(col("Is_Late") == 0, digits)


def pearson_corr(
    col1: ColumnOrName, col2: ColumnOrName, digits: int | None = None
) -> Column:
    """Return the Pearson correlation of two integer columns over the rows where both are non-null.

    Uses exact sums, so a constant column yields null rather than an error or floating-point noise.
    """
    both_non_null = as_column(col1).isNotNull() & as_column(col2).isNotNull()
    x, y = (
        when(both_non_null, as_column(column).cast("long")) for column in (col1, col2)
    )

    def co_moment(a: Column, b: Column) -> Column:
        sum_of_products = F.sum(a * b).cast(WIDE_INTEGER)
        return (
            count(a) * sum_of_products - F.sum(a).cast(WIDE_INTEGER) * F.sum(b)
        ).cast("double")

    return ratio(co_moment(x, y), sqrt(co_moment(x, x) * co_moment(y, y)), digits)
