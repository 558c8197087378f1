"""Wall-clock timestamp and calendar functions, all independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    floor,
    get,
    lit,
    lpad,
    make_dt_interval,
    split,
    try_to_timestamp,
    unix_seconds,
    weekday,
    when,
)

from orderlens.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

# English month and weekday names. The week starts on Monday.
MONTH_NAMES = "January February March April May June July August September October November December"
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"


def _parse_with_format(column_name: str, fmt: str) -> Column:
    """Parse a string column as UTC to preserve timestamps that fall in a DST gap of the session time zone."""
    utc_timestamp = try_to_timestamp(concat(column_name, lit(" Z")), lit(f"{fmt} X"))
    return lit("1970-01-01").cast("timestamp_ntz") + make_dt_interval(
        secs=unix_seconds(utc_timestamp)
    )


def parse_timestamp(column_name: str, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss string column as `timestamp_ntz`. Invalid values become null.

    Values that fail to parse are retried with `fallback_formats`, such as dd/MM/yyyy HH:mm.

    The cast validates the digits and the date, but also accepts short fields, fractional seconds, time zones and
    padding. Checking the positions of the first dash, the space and the trailing seconds rejects all of those. This
    is several times faster than a regular expression, which would cost more than the rest of the scan combined.
    """
    binary_expr = f"binary(`{column_name}`)"
    seconds_suffixes = ", ".join(f"':{second:02d}'" for second in range(60))
    matches_format = expr(
        f"substr({binary_expr}, 5, 1) = binary('-') AND substr({binary_expr}, 11, 1) = binary(' ') "
        f"AND string(substr({binary_expr}, 17)) IN ({seconds_suffixes})"
    )
    parsed = when(matches_format, col(column_name).try_cast("timestamp_ntz"))
    return (
        coalesce(
            parsed, *(_parse_with_format(column_name, fmt) for fmt in fallback_formats)
        )
        if fallback_formats
        else parsed
    )


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from `start` to `end`, negative if `end` is earlier."""
    return (as_column(end) - as_column(start)).cast("long")


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of 24-hour periods from `start` to `end`, floored: 2 hours gives 0 and -1 hour gives -1."""
    return floor(elapsed_seconds(start, end) / SECONDS_PER_DAY)


def month_name(date_col: ColumnOrName) -> Column:
    """Return the full English month name."""
    return get(split(lit(MONTH_NAMES), " "), F.month(date_col) - 1)


def day_name(date_col: ColumnOrName) -> Column:
    """Return the full English weekday name."""
    return get(split(lit(DAY_NAMES), " "), weekday(date_col))


def is_weekend(date_col: ColumnOrName) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days."""
    return (weekday(date_col) >= 5).cast("int")


def month_index(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return a sequential month index for grouping, sorting and computing month differences."""
    return as_column(year) * 12 + as_column(month) - 1


def to_month_index(date_col: ColumnOrName) -> Column:
    """Return the `month_index` of a date or timestamp."""
    return month_index(F.year(date_col), F.month(date_col))


def month_label(index: ColumnOrName) -> Column:
    """Format a `month_index` as a yyyy-MM string."""
    index = as_column(index)
    year, month = floor(index / 12), index % 12 + 1
    return concat(
        lpad(year.cast("string"), 4, "0"), lit("-"), lpad(month.cast("string"), 2, "0")
    )
