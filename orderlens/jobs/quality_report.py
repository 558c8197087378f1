"""Data quality job: check the completeness and plausibility of the stored order fact table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs.reporting import Report, Section, write_report
from orderlens.plans import audit
from orderlens.sources.fact_store import read_fact
from orderlens.storage.scratch import checkpoint

REPORT = Report("Data quality of the order fact", "section", ("column_name", "item"))


def _build_sections(
    available_cols: Sequence[str], counted: DataFrame, thresholds: audit.Thresholds
) -> list[Section]:
    """Build the report sections.

    The categorical and numeric profiles use whichever of their columns are available, and are skipped only if none are.
    """
    categorical_cols = [
        name for name in audit.CATEGORICAL_COLUMNS if name in available_cols
    ] or audit.CATEGORICAL_COLUMNS
    numeric_cols = [
        name for name in audit.NUMERIC_COLUMNS if name in available_cols
    ] or audit.NUMERIC_COLUMNS
    return [
        Section(
            "anomaly_summary",
            "Shape, outliers and duplicates",
            partial(
                audit.anomaly_summary, q=thresholds.outlier_quantile, counted=counted
            ),
            wants=audit.anomaly_summary.columns,
        ),
        Section(
            "null_profile",
            f"Nulls per column (flagged above {thresholds.null_flag_pct:g} percent)",
            partial(
                audit.null_profile, flag_pct=thresholds.null_flag_pct, counted=counted
            ),
            order={"n_null": False, "column_name": True},
            labels={"column_name": "column_name", "item": "severity"},
        ),
        Section(
            "category_profile",
            "Value counts",
            partial(audit.category_profile, columns=categorical_cols),
            needs=categorical_cols,
            wants=audit.CATEGORICAL_COLUMNS,
            order={"column_name": True, "n": False, "value": True},
            labels={"column_name": "column_name", "item": "value"},
        ),
        Section(
            "numeric_profile",
            "Numeric summaries",
            partial(audit.numeric_profile, columns=numeric_cols),
            needs=numeric_cols,
            wants=audit.NUMERIC_COLUMNS,
            order={"column_name": True},
            labels={"column_name": "column_name"},
        ),
    ]


def run_quality_report(
    spark: SparkSession,
    fact_dir: str,
    report_dir: str,
    thresholds: audit.Thresholds = audit.Thresholds(),
) -> DataFrame:
    """Run data quality checks on the stored fact table, write the report and return its metrics.

    Fails if the fact table is missing or partially written. A check whose column is missing is skipped with a
    notice. Data quality issues never fail the job.
    """
    fact_df = read_fact(spark, fact_dir)
    counts_df = checkpoint(
        audit.compute_audit_counts(fact_df, thresholds.slow_ship_days)
    )
    return write_report(
        REPORT,
        _build_sections(fact_df.columns, counts_df, thresholds),
        fact_df,
        report_dir,
    )
