"""Fixed-point arithmetic that is deterministic regardless of partitioning.

Floating-point sums vary slightly with row order, which is enough to change a rounded cent or a tie in a
ranking. Money is therefore summed as integer cents and ratios as integer basis points, and each metric is
divided and rounded only once, at the end.
"""

from pyspark.sql import Column
from pyspark.sql.functions import rint, try_divide

from orderlens.functions.columns import ColumnOrName, as_column

CENTS_PER_UNIT = 100.0
BASIS_POINTS_PER_UNIT = 10_000.0


def round_to_long(value: ColumnOrName) -> Column:
    """Round to the nearest integer, half to even, and cast to long."""
    return rint(value).cast("long")


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a monetary amount with at most two decimal places to integer cents."""
    return round_to_long(as_column(amount) * CENTS_PER_UNIT)


def from_cents(amount_in_cents: ColumnOrName) -> Column:
    """Convert cents to currency units."""
    return as_column(amount_in_cents) / CENTS_PER_UNIT


def to_basis_points(fraction: ColumnOrName) -> Column:
    """Convert a fraction with at most four decimal places to integer basis points."""
    return round_to_long(as_column(fraction) * BASIS_POINTS_PER_UNIT)


def divide_and_round(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two integers and round half to even. Returns null if the denominator is 0.

    Exact for numerators below 2**52: double-precision division is correctly rounded, so the result ends in
    exactly .5 only when the true quotient does.
    """
    return round_to_long(try_divide(numerator, denominator))


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int | None = None
) -> Column:
    """Divide two columns, rounding half to even if `digits` is given. Returns null if the denominator is 0."""
    if digits is None:
        return try_divide(numerator, denominator)
    scale = 10.0**digits
    return divide_and_round(as_column(numerator) * scale, denominator) / scale


def percent(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int | None = None
) -> Column:
    """Return `numerator` as a percentage of `denominator`, with the same rounding as `ratio`."""
    return ratio(as_column(numerator) * 100.0, denominator, digits)
