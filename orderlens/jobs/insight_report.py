"""Insight report job: run the standard business analyses on the stored order fact table."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs.reporting import Report, Section, write_report
from orderlens.plans import insights
from orderlens.sources.fact_store import read_fact
from orderlens.sources.schemas import CATEGORY_COLUMN
from orderlens.storage.scratch import checkpoint

REPORT = Report("Business insights from the order fact", "insight", ("item",))


def _build_section(
    analysis: Callable,
    title: str,
    key_cols: Sequence[str] = (),
    sort_cols: Sequence[str] = (),
) -> Section:
    """Build a section whose `item` label is the colon-separated key values, or "all" for a single row with no key."""
    item_expr = f"concat_ws(':', {', '.join(key_cols)})" if key_cols else "'all'"
    return Section(
        analysis.__name__,
        title,
        analysis,
        needs=analysis.columns,
        order=dict.fromkeys(sort_cols, True),
        labels={"item": item_expr},
        key=key_cols,
    )


SECTIONS = (
    _build_section(
        insights.top_states, "States with the most orders", ["customer_state"], ["rank"]
    ),
    _build_section(insights.on_time_rate, "Deliveries on time"),
    _build_section(
        insights.on_time_by_category,
        "Most punctual categories",
        [CATEGORY_COLUMN],
        ["rank"],
    ),
    _build_section(
        insights.ship_speed_by_seller_state,
        "Fastest and slowest seller states",
        ["side", "seller_state"],
        ["side", "rank"],
    ),
    _build_section(
        insights.revenue_by_category,
        "Categories with the most revenue",
        [CATEGORY_COLUMN],
        ["rank"],
    ),
    _build_section(
        insights.late_rate_by_category,
        "Categories most often late",
        [CATEGORY_COLUMN],
        ["rank"],
    ),
    _build_section(
        insights.review_late_correlation, "Correlation of review score and lateness"
    ),
    _build_section(
        insights.review_by_lateness,
        "Reviews of punctual and late orders",
        ["Is_Late"],
        ["Is_Late"],
    ),
    _build_section(
        insights.payment_breakdown, "Orders by payment type", ["payment_type"], ["rank"]
    ),
    _build_section(insights.monthly_orders, "Orders per month", ["Period"], ["Period"]),
    _build_section(
        insights.freight_by_category,
        "Categories with the highest share of freight",
        [CATEGORY_COLUMN],
        ["rank"],
    ),
    _build_section(
        insights.speed_distribution, "Deliveries by speed", ["Bucket"], ["position"]
    ),
)


def run_insight_report(
    spark: SparkSession, fact_dir: str, report_dir: str
) -> DataFrame:
    """Analyse the stored fact table, write the report and return its metrics.

    Fails if the fact table is missing or partially written. An analysis with missing columns is skipped with a
    notice. The four category rankings share one scan; the others each read only the two or three columns they need.
    """
    fact_df = read_fact(spark, fact_dir)
    category_metrics_df = (
        checkpoint(insights.category_metrics(fact_df))
        if CATEGORY_COLUMN in fact_df.columns
        else None
    )

    def reuse_category_metrics(section: Section) -> Section:
        rank_fn = getattr(section.analysis, "of_figures", None)
        return (
            replace(section, analysis=lambda _: rank_fn(category_metrics_df))
            if rank_fn
            else section
        )

    return write_report(
        REPORT, list(map(reuse_category_metrics, SECTIONS)), fact_df, report_dir
    )
