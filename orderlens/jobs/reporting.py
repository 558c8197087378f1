"""Shared reporting utilities.

A report directory contains one table per section, a combined metrics table (`figures`) and a text summary.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import NumericType, StructType

from orderlens.operators.grouping import select_constants
from orderlens.operators.joins import union_by_name
from orderlens.parallel import map_concurrently
from orderlens.storage.files import write_bytes
from orderlens.storage.scratch import save_table

logger = logging.getLogger(__name__)

METRICS_TABLE = "figures"
SUMMARY_FILE = "summary.txt"

# Rows per rendered page. Each page repeats the column headers.
PAGE_ROWS = 1000

_MAX_DECIMALS = 4


@dataclass(frozen=True)
class Section:
    """Definition of one result table in a report.

    `analysis` computes the result from the fact table. `needs` lists required columns: if any is missing, the
    section is skipped. `wants` lists optional columns: if one is missing, only its checks are skipped. `order` maps
    the summary's sort columns to an ascending flag. `labels` are SQL expressions that identify the section's rows
    in the metrics table, which includes every numeric column not in `key`.
    """

    name: str
    title: str
    analysis: Callable[[DataFrame], DataFrame]
    needs: Sequence[str] = ()
    wants: Sequence[str] = ()
    order: Mapping[str, bool] = field(default_factory=dict)
    labels: Mapping[str, str] = field(default_factory=dict)
    key: Sequence[str] = ()


@dataclass(frozen=True)
class Report:
    """A report's title and the section and label columns that identify its metrics."""

    title: str
    section_column: str
    label_columns: Sequence[str]


def _format_cell(value: object, decimals: int) -> str:
    if value is None:
        return "(null)"
    if isinstance(value, float):
        return f"{value:,.{decimals}f}"
    if isinstance(value, int):
        return f"{value:,}"
    text = str(value)
    return text if text and text == text.strip() and text.isprintable() else repr(text)


def _format_column(column: Sequence[object]) -> list[str]:
    """Format a column's values using the most decimal places any of them needs, up to `_MAX_DECIMALS`."""
    floats = [value for value in column if isinstance(value, float)]
    lossless_decimals = (
        n
        for n in range(_MAX_DECIMALS)
        if all(value == round(value, n) for value in floats)
    )
    decimals = next(lossless_decimals, _MAX_DECIMALS)
    return [_format_cell(value, decimals) for value in column]


def _align_rows(rows: Sequence[Sequence[str]], right_aligned: Sequence[bool]) -> str:
    formats = [
        f"{'>' if right else '<'}{max(map(len, cells))}"
        for right, cells in zip(right_aligned, zip(*rows))
    ]
    return "\n".join("  ".join(map(format, row, formats)).rstrip() for row in rows)


def _render_page(rows: Sequence[Row], schema: StructType) -> str:
    is_numeric = [isinstance(column.dataType, NumericType) for column in schema]
    return _align_rows(
        [schema.names, *zip(*map(_format_column, zip(*rows)))], is_numeric
    )


def _iter_pages(df: DataFrame, page_size: int) -> Iterator[str]:
    rows = df.toLocalIterator()
    while page := list(islice(rows, page_size)):
        yield _render_page(page, df.schema)


def render_pages(
    df: DataFrame, page_size: int = PAGE_ROWS, whole: bool = True
) -> Iterable[str]:
    """Render a DataFrame as pages of aligned text, or only the first page if `whole` is false.

    A single row is displayed vertically. Large results are fetched lazily, one partition at a time.
    """
    rows = df.limit(page_size + 1).collect()
    if len(rows) > page_size:
        return (
            _iter_pages(df, page_size)
            if whole
            else [_render_page(rows[:page_size], df.schema), "(and more rows)"]
        )
    if len(rows) == 1:
        return [
            _align_rows(
                [
                    (name, *_format_column([value]))
                    for name, value in zip(df.columns, rows[0])
                ],
                [False, True],
            )
        ]
    return [_render_page(rows, df.schema)]


def render_table(df: DataFrame, max_rows: int = PAGE_ROWS) -> str:
    """Render a preview of a DataFrame for the terminal."""
    return "\n".join(render_pages(df, max_rows, whole=False))


def _unpivot_metrics(report: Report, section: Section, df: DataFrame) -> DataFrame:
    metric_cols = [
        c.name
        for c in df.schema
        if isinstance(c.dataType, NumericType) and c.name not in section.key
    ]
    labelled_df = df.select(
        lit(section.name).alias(report.section_column),
        *(
            expr(section.labels.get(name, "null")).cast("string").alias(name)
            for name in report.label_columns
        ),
        *(col(name).cast("double") for name in metric_cols),
    )
    return labelled_df.unpivot(
        [report.section_column, *report.label_columns], metric_cols, "metric", "figure"
    )


def _create_empty_metrics(spark: SparkSession, report: Report) -> DataFrame:
    names = (report.section_column, *report.label_columns, "metric")
    string_cols = (lit(None).cast("string").alias(name) for name in names)
    return spark.range(0).select(*string_cols, lit(None).cast("double").alias("figure"))


def write_report(
    report: Report, sections: Sequence[Section], fact_df: DataFrame, report_dir: str
) -> DataFrame:
    """Compute and write the sections, overwriting the previous report, and return the saved metrics table.

    A skipped section's table contains only a `notice`, so stale results cannot be mistaken for current ones.
    """
    spark = fact_df.sparkSession

    def warn_skipped(description: str, missing_cols: Sequence[str]) -> str:
        notice = f"Skipped {description}: the fact has no {', '.join(missing_cols)}."
        logger.warning(notice)
        return notice

    def write_section(section: Section) -> tuple[list[DataFrame], Iterable[str]]:
        table_dir = f"{report_dir}/{section.name}"
        if missing_required := [
            column for column in section.needs if column not in fact_df.columns
        ]:
            notice = warn_skipped(section.name, missing_required)
            save_table(select_constants(spark, lit(notice).alias("notice")), table_dir)
            return [], [notice]
        missing_optional = [
            column for column in section.wants if column not in fact_df.columns
        ]
        notices = [
            warn_skipped(f"a check of {section.name}", [column])
            for column in missing_optional
        ]
        section_df = save_table(section.analysis(fact_df), table_dir)
        sorted_df = (
            section_df.orderBy(
                list(section.order), ascending=list(section.order.values())
            )
            if section.order
            else section_df
        )
        return [_unpivot_metrics(report, section, section_df)], chain(
            render_pages(sorted_df), notices
        )

    metric_dfs, summary_parts = [_create_empty_metrics(spark, report)], [
        [report.title, "=" * len(report.title)]
    ]
    for section, (section_metrics, pages) in zip(
        sections, map_concurrently(spark, write_section, sections)
    ):
        metric_dfs += section_metrics
        summary_parts += [["", section.title, "-" * len(section.title)], pages]
    write_bytes(
        spark,
        f"{report_dir}/{SUMMARY_FILE}",
        (f"{text}\n".encode() for text in chain(*summary_parts)),
    )
    return save_table(
        union_by_name(metric_dfs).hint("rebalance"), f"{report_dir}/{METRICS_TABLE}"
    )
