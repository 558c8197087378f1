"""Tests for the physical plan properties that queries need to scale on a cluster."""

import re
from collections import Counter

import pytest

from orderlens.cli import get_query_registry
from orderlens.jobs.insight_report import run_insight_report
from orderlens.jobs.quality_report import run_quality_report
from orderlens.plans import audit, queries
from orderlens.sources.fact_store import write_fact
from orderlens.sources.schemas import CATEGORY_COLUMN
from orderlens.sources.tables import ParquetTables

# HotSpot does not JIT-compile methods above this size; interpreting them makes a stage several times slower.
JIT_LIMIT_BYTES = 8000

ANALYSES = [
    name
    for name, query in get_query_registry().items()
    if query.__module__ == queries.__name__
]


def get_physical_plan(df):
    """Return the physical plan, which is the final AQE plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def execute_and_get_plan(df):
    df.collect()
    return get_physical_plan(df)


def get_scanned_columns(df):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return {column.split("#")[0] for scan in scans for column in scan.split(",")}


def capture_executed_plans(spark, action):
    """Run `action` and return the physical plan of every query it executes, including checkpoints and writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - 100, 0), 100
        )
        return [executions.apply(i) for i in range(executions.size())]

    seen_ids = {e.executionId() for e in get_recent_executions()}
    action()
    return [
        e.physicalPlanDescription()
        for e in get_recent_executions()
        if e.executionId() not in seen_ids
    ]


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_avoids_python_udfs_cross_joins_and_forced_broadcasts(
    spark, tiny_dir, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    final_plans = []
    intermediate_plans = capture_executed_plans(
        spark,
        lambda: final_plans.append(
            get_physical_plan(get_query_registry()[name](spark, tiny_dir))
        ),
    )
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|Broadcast",
        "".join(intermediate_plans + final_plans),
    )


def test_order_fact_is_lazy_and_pushes_down_status_filter(spark, tiny_dir):
    assert (
        capture_executed_plans(spark, lambda: queries.order_fact(spark, tiny_dir)) == []
    )
    assert (
        "PushedFilters: [Or(IsNull(order_status),Not(In(order_status"
        in get_physical_plan(queries.order_fact(spark, tiny_dir))
    )


def test_stage_row_counts_scans_each_source_at_most_twice(spark, tiny_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    scan_counts = Counter(
        re.findall(
            r"/(\w+)\.parquet",
            execute_and_get_plan(queries.stage_row_counts(spark, tiny_dir)),
        )
    )
    assert len(scan_counts) == 8 and max(scan_counts.values()) == 2


@pytest.mark.parametrize(
    ("job", "column"),
    [(run_insight_report, CATEGORY_COLUMN), (run_quality_report, "Is_Late")],
)
def test_report_sections_share_single_column_scan(
    spark, tiny_dir, tmp_path, job, column
):
    write_fact(queries.order_fact(spark, tiny_dir), str(tmp_path / "fact"))
    plans = capture_executed_plans(
        spark, lambda: job(spark, str(tmp_path / "fact"), str(tmp_path / "report"))
    )
    fact_scan_pattern = rf"/fact\]\n(?:.+\n)*?ReadSchema: .*\b{column}:"
    assert sum(bool(re.search(fact_scan_pattern, plan)) for plan in plans) == 1


def test_analysis_prunes_unused_columns(spark, tiny_dir):
    assert get_scanned_columns(queries.monthly_orders(spark, tiny_dir)) == {
        "order_status",
        "order_purchase_timestamp",
    }
    assert get_scanned_columns(queries.top_states(spark, tiny_dir)) == {
        *("order_id", "order_status", "customer_id", "customer_state"),
        *("review_score", "review_creation_date"),
    }


def test_top_k_queries_apply_limit_before_shuffle(spark, tiny_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        queries.revenue_by_category(spark, tiny_dir)
    )
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(queries.top_products_per_category(spark, tiny_dir)),
    )


def test_null_profile_uses_single_scan_for_all_columns(spark, tiny_dir):
    assert (
        get_physical_plan(
            audit.null_profile(ParquetTables(spark, tiny_dir)["market_orders"])
        ).count("FileScan")
        == 1
    )


@pytest.mark.parametrize(
    ("name", "n_tables"),
    [
        ("order_fact", 8),
        ("numeric_profile", 3),
        ("ship_speed_by_seller_state", 3),
        ("zip_prefix_locations", 1),
        ("shipping_distance_profile", 5),
    ],
)
def test_each_table_is_scanned_once_when_results_are_reused(
    spark, tiny_dir, name, n_tables
):
    assert (
        execute_and_get_plan(get_query_registry()[name](spark, tiny_dir)).count(
            "FileScan"
        )
        == n_tables
    )


@pytest.mark.parametrize(
    "name",
    ["order_fact", "slice_fact", "monthly_null_drift", "delivery_stage_breakdown"],
)
def test_codegen_for_widest_stages_stays_below_jit_limit(spark, tiny_dir, name):
    result = get_query_registry()[name](spark, tiny_dir)
    result.collect()
    generated_code = spark._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < JIT_LIMIT_BYTES
    )
