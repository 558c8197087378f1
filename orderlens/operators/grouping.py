"""Helpers for grouping rows and reshaping aggregates for reports."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from orderlens.functions.columns import ColumnOrName, as_column, alias_columns
from orderlens.operators.joins import union_by_name


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this supports Parquet predicate pushdown."""
    return rows.filter(reduce(and_, (col(name).isNotNull() for name in columns)))


def group_by_non_null(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys`, excluding rows where any key is null."""
    return filter_not_null(rows, *keys).groupBy(*keys)


def select_constants(spark: SparkSession, *columns: Column) -> DataFrame:
    """Select constant expressions from a single-row DataFrame."""
    return spark.range(1, numPartitions=1).select(*columns)


def fill_domain(results: DataFrame, key: str, labels: Sequence[str]) -> DataFrame:
    """Return exactly one row per label, with its 1-based `position` and nulls for labels missing from `results`."""
    entries = (
        struct(lit(label).alias(key), lit(pos).alias("position"))
        for pos, label in enumerate(labels, 1)
    )
    domain = select_constants(results.sparkSession, inline(array(*entries)))
    # Plain equality would push a null check down to the scan, where the key would be computed a second time.
    return domain.join(results, domain[key].eqNullSafe(results[key]), "left").drop(
        results[key]
    )


def with_null_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row so that subtotals over empty input still produce a grand total."""
    return union_by_name([rows, select_constants(rows.sparkSession)])


def pivot_table(
    df: DataFrame,
    rows: Sequence[str],
    column: str,
    values: Sequence[str | int],
    amount: ColumnOrName,
    aggregate: Callable[[Column], Column] = F.sum,
) -> DataFrame:
    """Pivot `amount` into one column per listed value of `column`, followed by `other` and `Total`.

    `other` covers unlisted values and nulls. Rows with a null in any of the `rows` keys are excluded. Pivot
    values are passed explicitly rather than inferred, so only one scan and one shuffle are needed.
    """
    pivot_col, amount = col(column), as_column(amount)
    pivot_exprs = {str(value): when(pivot_col == value, amount) for value in values}
    pivot_exprs["other"] = when(pivot_col.isNull() | ~pivot_col.isin(*values), amount)
    pivot_exprs["Total"] = amount
    aggregates = alias_columns(
        {name: aggregate(expr) for name, expr in pivot_exprs.items()}
    )
    return group_by_non_null(df, *rows).agg(*aggregates)
