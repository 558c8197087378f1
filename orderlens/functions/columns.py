"""Helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, struct

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, or return an existing `Column` unchanged."""
    return col(column) if isinstance(column, str) else column


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its key, for use in `select` or `agg`."""
    return [expression.alias(name) for name, expression in expressions.items()]


def nulls_last_key(**fields: ColumnOrName) -> Column:
    """Build a struct sort key that orders by each field in turn, ascending with nulls last.

    Aggregating the key with `F.min` selects the first row per group. Unlike a window function, this allows
    partial aggregation, so even a heavily skewed group shuffles only one row per input partition.
    """
    struct_fields = []
    for name, field in fields.items():
        column = as_column(field)
        struct_fields += [column.isNull().alias(f"{name}_is_null"), column.alias(name)]
    return struct(*struct_fields)
