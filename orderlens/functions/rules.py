"""Row-level business rules for marketplace orders, line items and reviews."""

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, when, width_bucket

from orderlens.functions.columns import ColumnOrName, as_column
from orderlens.functions.exact import BASIS_POINTS_PER_UNIT, to_cents, divide_and_round

# Order statuses that do not count as a sale.
CANCELED = "canceled"
UNAVAILABLE = "unavailable"

# Delivery speed buckets and their inclusive upper bounds in days. The last bucket is unbounded.
SPEED_BUCKETS = ("Fast", "Normal", "Slow", "Very Slow")
SPEED_LIMITS = (7, 14, 21)

# Satisfaction labels for review scores below, at and above the neutral score.
NEGATIVE, NEUTRAL, POSITIVE = SATISFACTION_LABELS = ("Negative", "Neutral", "Positive")
NEUTRAL_SCORE = 3

# Approvals that take more than this many days are flagged as anomalies.
SLOW_SHIP_DAYS = 30


def is_canceled_or_unavailable(status: ColumnOrName) -> Column:
    """Return whether the status is exactly "canceled" or "unavailable". Null or any other value counts as a sale."""
    return as_column(status).isNotNull() & as_column(status).isin(CANCELED, UNAVAILABLE)


def is_late(delivered_at: ColumnOrName, promised_at: ColumnOrName) -> Column:
    """Return 1 if `delivered_at` is strictly after `promised_at`, 0 if not, or null if either is null."""
    return (as_column(delivered_at) > as_column(promised_at)).cast("int")


def lateness_label(late_flag: ColumnOrName) -> Column:
    """Map the `is_late` flag to an "On-Time" or "Late" label."""
    late_flag = as_column(late_flag)
    return when(late_flag == 0, "On-Time").when(late_flag == 1, "Late")


def speed_bucket(
    days: ColumnOrName, upper_bounds: Sequence[int] = SPEED_LIMITS
) -> Column:
    """Return the speed bucket for a delivery time in whole days, or null if `days` is null.

    The array lookup references `days` only once, so filtering on the bucket does not re-evaluate it for each bound.
    """
    min_day = upper_bounds[0]
    max_day = upper_bounds[-1] + 1
    labels = [
        SPEED_BUCKETS[bisect_left(upper_bounds, day)]
        for day in range(min_day, max_day + 1)
    ]
    offset = width_bucket(days, lit(min_day + 1), lit(max_day), max_day - min_day - 1)
    return get(lit(labels), offset.cast("int"))


def is_negative(score: ColumnOrName) -> Column:
    """Return whether a review score is below neutral, which counts as a complaint."""
    return as_column(score) < NEUTRAL_SCORE


def satisfaction_label(score: ColumnOrName) -> Column:
    """Label a score as Negative, Neutral or Positive, even outside the 1-5 range. Returns null for a null score."""
    score = as_column(score)
    return (
        when(is_negative(score), NEGATIVE)
        .when(score == NEUTRAL_SCORE, NEUTRAL)
        .when(score > NEUTRAL_SCORE, POSITIVE)
    )


def line_revenue_cents(
    price: ColumnOrName = "price", freight: ColumnOrName = "freight_value"
) -> Column:
    """Return a line item's revenue (price plus freight) in cents, or 0 if either is null."""
    return coalesce(to_cents(price) + to_cents(freight), lit(0))


def freight_share_bps(
    freight_cents: ColumnOrName, revenue_cents: ColumnOrName
) -> Column:
    """Return freight as a share of revenue in integer basis points, or null if revenue is 0 or null."""
    return divide_and_round(
        as_column(freight_cents) * BASIS_POINTS_PER_UNIT, revenue_cents
    )
