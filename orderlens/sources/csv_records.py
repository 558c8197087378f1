"""Reassemble multiline CSV records in parallel, without reading a whole file in a single task.

The files are read as plain text lines. A line with an odd number of quotes opens or closes a multiline field, so a
running count of those lines determines whether each line is a complete record or a fragment of one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from orderlens.operators.ranking import with_running_sums

# Quotes in the middle of a field are either escaped by doubling or literal characters, as in `5" nail`.
_INNER_QUOTES_PATTERN = r'(?<=[^,"])"+(?=[^,"\r])'
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\n][^,\n]*+|)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line into the `value` column, excluding the trailing line feed."""
    return spark.read.text(path, lineSep="\n")


def toggles_quote_state() -> Column:
    """Return whether a line starts outside a quoted field and ends inside one, or vice versa."""
    without_inner_quotes = regexp_replace("value", _INNER_QUOTES_PATTERN, "")
    return col("value").contains('"') & (
        regexp_count(without_inner_quotes, lit('"')) % 2 == 1
    )


def _validate_or_raise(value: Column, is_valid: Column, error_message: str) -> Column:
    return when(is_valid, value).otherwise(
        raise_error(concat("file", lit(f" {error_message}")))
    )


def _strip_carriage_return(text: Column) -> Column:
    return regexp_replace(text, r"\r\z", "")


def read_records(lines: DataFrame, header: str) -> DataFrame:
    """Return the raw text of each data row as `record`. Mismatched headers or unbalanced quotes fail the read."""
    indexed_lines = lines.select(
        "value",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        toggles_quote_state().cast("int").alias("turns"),
        lit(1).alias("lines"),
    )
    lines_with_counts = with_running_sums(
        indexed_lines,
        ["turns", "lines"],
        ["place"],
        "split",
        ["file"],
        file_splits=True,
    )
    is_data = col("lines_through") > 1
    is_valid_line = is_data | (
        _strip_carriage_return(col("value")) == header.removesuffix("\r")
    )
    data_lines = lines_with_counts.filter(
        _validate_or_raise(
            is_data, is_valid_line, "has another header than the first part."
        )
    )

    is_fragment = (col("turns") == 1) | (col("turns_through") % 2 == 1)
    single_line_records = data_lines.filter(~is_fragment).select(
        _strip_carriage_return(col("value")).alias("record")
    )
    sorted_fragments = sort_array(collect_list(struct("lines_through", "value")))[
        "value"
    ]
    multiline_records = (
        data_lines.filter(is_fragment)
        .groupBy("file", ceil(col("turns_through") / 2))
        .agg(_strip_carriage_return(array_join(sorted_fragments, "\n")).alias("text"))
        .select(
            _validate_or_raise(
                col("text"), col("text").rlike(_RECORD_PATTERN), "has a stray quote."
            ).alias("record")
        )
    )
    return single_line_records.filter(col("record") != "").union(multiline_records)
