"""Run all batch jobs in order from one entry point, skipping completed steps when resuming an interrupted run."""

import logging
from collections.abc import Callable
from dataclasses import astuple, dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from orderlens.functions.columns import alias_columns
from orderlens.jobs.etl import open_fact_sources
from orderlens.jobs.insight_report import run_insight_report
from orderlens.jobs.quality_report import run_quality_report
from orderlens.jobs.reporting import METRICS_TABLE
from orderlens.operators.grouping import select_constants
from orderlens.operators.joins import union_by_name
from orderlens.plans.audit import Thresholds
from orderlens.plans.calendar import FIRST_DAY, LAST_DAY, date_dimension, date_spine
from orderlens.plans.fact import FACT_SOURCES, order_fact
from orderlens.sources.catalog import Export
from orderlens.sources.fact_store import read_fact, write_fact
from orderlens.sources.tables import Tables
from orderlens.storage.files import (
    is_complete,
    list_names,
    read_metadata,
    write_record,
    write_text,
)
from orderlens.storage.scratch import checkpoint, save_table

logger = logging.getLogger(__name__)

FACT_STEP = "order_fact"
STEP_NAMES = (FACT_STEP, "quality_report", "insight_report", "date_dimension")

_METRIC_KEY = ("report", "section", "column_name", "item", "metric")


@dataclass(frozen=True)
class _Step:
    """A pipeline step.

    `write` populates the step's directory, writing the table at the relative path `table` last. `options` holds
    the settings the step runs with.
    """

    name: str
    write: Callable[[str], object]
    table: str = ""
    reads_fact: bool = False
    options: tuple = ()


class FullRefresh:
    """Refreshes `output_dir` from the current state of an export, with one subdirectory per step."""

    def __init__(
        self,
        spark: SparkSession,
        export: Export | str,
        output_dir: str,
        thresholds: Thresholds = Thresholds(),
        days: tuple[date, date] = (FIRST_DAY, LAST_DAY),
    ) -> None:
        """`thresholds` configures the quality checks; `days` is the first and last date of the date dimension."""
        self._spark = spark
        self._export = Export.of(export)
        self._output_dir = output_dir
        self._fingerprint = self._export.fingerprint(spark, FACT_SOURCES)
        self._sources: Tables = {}
        fact_dir = f"{output_dir}/{FACT_STEP}"
        run_audit = partial(run_quality_report, spark, fact_dir, thresholds=thresholds)
        self._steps = (
            _Step(FACT_STEP, lambda path: write_fact(order_fact(self._sources), path)),
            _Step(
                "quality_report",
                run_audit,
                METRICS_TABLE,
                reads_fact=True,
                options=astuple(thresholds),
            ),
            _Step(
                "insight_report",
                partial(run_insight_report, spark, fact_dir),
                METRICS_TABLE,
                reads_fact=True,
            ),
            _Step(
                "date_dimension",
                lambda path: save_table(date_dimension(date_spine(spark, *days)), path),
                options=days,
            ),
        )

    def run(self, last_step: str | None = None, anew: bool = False) -> None:
        """Run the incomplete steps (all steps if `anew`) through `last_step`, stopping at the first failure.

        A step is complete if its progress record was written after its output, that output is still complete, and
        neither the export's files nor the step's options have changed since. The sources and their columns are
        validated before anything is written.
        """
        if last_step not in (None, *STEP_NAMES):
            raise ValueError(
                f"There is no step {last_step!r}; the steps are {', '.join(STEP_NAMES)}."
            )
        if anew or not self._finished_in(self._steps[0]):
            self._sources = open_fact_sources(self._spark, self._export)
        attempt = self._begin_attempt()
        for step in self._steps:
            if not anew and (completed_attempt := self._finished_in(step)):
                logger.info(
                    "Skipping %s, which attempt %d finished.",
                    step.name,
                    completed_attempt,
                )
            else:
                logger.info("Running %s in attempt %d.", step.name, attempt)
                self._do(step, attempt)
            if step.name == last_step:
                return

    def figures(self) -> DataFrame:
        """Return all metrics from the two completed reports, checkpointed so the next refresh does not affect them."""
        report_dfs = (
            self._spark.read.parquet(self._table_dir(step))
            .withColumnRenamed("insight", "section")
            .withColumn("report", lit(step.name))
            for step in self._steps
            if step.reads_fact
        )
        return checkpoint(union_by_name(report_dfs).select(*_METRIC_KEY, "figure"))

    def status(self) -> DataFrame:
        """Return each step with the `attempt` that completed it and its row and column counts (null if incomplete)."""
        return union_by_name(
            self._status_of(step_no, step)
            for step_no, step in enumerate(self._steps, 1)
        )

    def _status_of(self, step_no: int, step: _Step) -> DataFrame:
        attempt = self._finished_in(step)
        progress_cols = alias_columns(
            {
                "step_no": lit(step_no),
                "step": lit(step.name),
                "attempt": lit(attempt).cast("int"),
            }
        )
        if not attempt:
            null_shape = {
                "n_rows": lit(None).cast("long"),
                "n_columns": lit(None).cast("int"),
            }
            return select_constants(
                self._spark, *progress_cols, *alias_columns(null_shape)
            )
        table_dir = self._table_dir(step)
        output_df = (
            read_fact(self._spark, table_dir)
            if step.name == FACT_STEP
            else self._spark.read.parquet(table_dir)
        )
        return output_df.agg(
            *progress_cols,
            *alias_columns(
                {"n_rows": count("*"), "n_columns": lit(len(output_df.columns))}
            ),
        )

    def _do(self, step: _Step, attempt: int) -> None:
        downstream_steps = [
            other
            for other in self._steps
            if other.reads_fact and step.name == FACT_STEP
        ]
        for stale_step in (step, *downstream_steps):
            write_record(self._spark, self._record_path(stale_step), None)
        step.write(f"{self._output_dir}/{step.name}")
        write_record(
            self._spark,
            self._record_path(step),
            {"attempt": attempt, "inputs": self._inputs(step)},
        )

    def _begin_attempt(self) -> int:
        attempts_dir = f"{self._output_dir}/_progress/attempts"
        attempt = len(list_names(self._spark, attempts_dir)) + 1
        write_text(self._spark, f"{attempts_dir}/{attempt}", self._export.folder)
        return attempt

    def _finished_in(self, step: _Step) -> int | None:
        record = read_metadata(self._spark, self._record_path(step))
        is_current = record and record.get("inputs") == self._inputs(step)
        return (
            record["attempt"]
            if is_current and is_complete(self._spark, self._table_dir(step))
            else None
        )

    def _inputs(self, step: _Step) -> str:
        return f"{self._fingerprint} {step.options}"

    def _record_path(self, step: _Step) -> str:
        return f"{self._output_dir}/_progress/{step.name}.json"

    def _table_dir(self, step: _Step) -> str:
        return f"{self._output_dir}/{step.name}/{step.table}"


def compare_metrics(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the metrics of two refreshes side by side; `saved_by` is "first", "second" or "both"."""
    combined_df = union_by_name(
        metrics_df.select(
            *_METRIC_KEY, col("figure").alias(column), lit(run).alias("run")
        )
        for metrics_df, column, run in (
            (old_df, "old_figure", "first"),
            (new_df, "new_figure", "second"),
        )
    )
    return combined_df.groupBy(*_METRIC_KEY).agg(
        F.max("old_figure").alias("old_figure"),
        F.max("new_figure").alias("new_figure"),
        when(count("*") > 1, "both").otherwise(F.max("run")).alias("saved_by"),
    )
