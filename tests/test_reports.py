"""Tests for the output, skip and rerun behaviour of the report, dashboard and refresh jobs."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from orderlens.errors import SourceError
from orderlens.jobs import full_refresh
from orderlens.jobs.dashboard_refresh import refresh_dashboard
from orderlens.jobs.exports import quarantine_orders
from orderlens.jobs.full_refresh import FullRefresh
from orderlens.jobs.insight_report import run_insight_report
from orderlens.jobs.quality_report import run_quality_report
from orderlens.jobs.reporting import PAGE_ROWS, render_table
from orderlens.plans import dashboard, insights
from orderlens.plans.audit import Thresholds
from orderlens.plans.fact import order_fact
from orderlens.sources.csv_files import write_csv
from orderlens.sources.fact_store import read_fact, write_fact
from orderlens.sources.schemas import CATEGORY_COLUMN
from orderlens.sources.tables import ParquetTables
from tests.support import assert_rows, create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def fact_dir(spark, tiny_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("fact"))
    write_fact(order_fact(ParquetTables(spark, tiny_dir)), output_dir)
    return output_dir


def collect_distinct_values(df, column):
    return {value for (value,) in df.select(column).collect()}


@pytest.mark.parametrize(
    "job", [run_quality_report, run_insight_report, refresh_dashboard]
)
def test_missing_fact_table_raises_source_error(spark, tmp_path, job):
    with pytest.raises(SourceError, match="no order fact"):
        job(spark, str(tmp_path / "nowhere"), str(tmp_path / "report"))
    assert not (tmp_path / "report").exists()


def test_quality_report_skips_checks_for_missing_columns(
    spark, fact_dir, tmp_path, caplog
):
    write_csv(
        read_fact(spark, fact_dir).select("Is_Late", "payment_type"),
        str(tmp_path / "narrow"),
    )
    metrics = run_quality_report(
        spark, str(tmp_path / "narrow"), str(tmp_path / "report")
    )

    assert collect_distinct_values(metrics, "section") == {
        "anomaly_summary",
        "null_profile",
        "category_profile",
    }
    assert collect_distinct_values(
        metrics.filter("section = 'category_profile'"), "column_name"
    ) == {"payment_type"}
    checks = collect_distinct_values(
        metrics.filter("section = 'anomaly_summary'"), "metric"
    )
    assert checks == {"n_rows", "n_columns", "n_late", "late_pct"}
    assert "Total_Revenue" in caplog.text
    summary = (tmp_path / "report" / "summary.txt").read_text("utf-8")
    assert "Skipped numeric_profile" in summary and "credit_card" in summary
    assert (
        "Skipped a check of category_profile: the fact has no order_status." in summary
    )


def test_quality_report_lists_all_values_and_applies_custom_thresholds(spark, tmp_path):
    n_rows = 2 * PAGE_ROWS + 1
    columns = (
        "concat('kind', id, '.') as payment_type",
        "nullif(id, 0) as Days_To_Ship",
        "double(id) as Total_Revenue",
    )
    spark.range(n_rows).selectExpr(*columns).write.parquet(str(tmp_path / "fact"))
    metrics = run_quality_report(
        spark,
        str(tmp_path / "fact"),
        str(tmp_path / "report"),
        Thresholds(0.01, 0.5, 1990),
    )

    summary = (tmp_path / "report" / "summary.txt").read_text("utf-8")
    assert all(f"kind{i}." in summary for i in range(n_rows))
    counts = metrics.filter(
        "metric in ('n_slow_ship', 'n_revenue_outliers') or item = 'flag' and metric = 'n_null'"
    )
    expected = [("n_slow_ship", 10.0), ("n_revenue_outliers", 1000.0), ("n_null", 1.0)]
    assert_rows(counts.select("metric", "figure"), expected)


def test_insight_report_preserves_rank_order_and_overwrites_stale_output(
    spark, fact_dir, tmp_path, caplog
):
    report_dir = tmp_path / "report"
    fact = read_fact(spark, fact_dir)
    run_insight_report(spark, fact_dir, str(report_dir))
    ranking = insights.revenue_by_category(fact)
    assert_rows(
        spark.read.parquet(str(report_dir / "revenue_by_category")),
        collect_sorted_rows(ranking),
    )
    lines = (
        (report_dir / "summary.txt")
        .read_text("utf-8")
        .split("most revenue")[1]
        .splitlines()[3:13]
    )
    assert [line.split()[0] for line in lines] == [
        row[CATEGORY_COLUMN] for row in ranking.orderBy("rank").collect()
    ]

    fact.select("Is_Late").write.parquet(str(tmp_path / "narrow"))
    metrics = run_insight_report(spark, str(tmp_path / "narrow"), str(report_dir))
    assert collect_distinct_values(metrics, "insight") == {"on_time_rate"}
    assert spark.read.parquet(str(report_dir / "revenue_by_category")).columns == [
        "notice"
    ]
    assert "Skipped revenue_by_category" in caplog.text


def test_render_table_truncates_long_table_with_notice(spark):
    rows = [("padded ", 1234.5, 0.5), (None, 7.0, 1 / 3), ("unseen", 0.25, 0.0)]
    assert render_table(
        create_df(spark, "name string, x double, y double", rows), max_rows=2
    ).splitlines() == [
        "name             x       y",
        "'padded '  1,234.5  0.5000",
        "(null)         7.0  0.3333",
        "(and more rows)",
    ]


def test_dashboard_tables_match_filtered_fact(spark, fact_dir, tmp_path):
    refresh_dashboard(spark, fact_dir, str(tmp_path))
    tables = refresh_dashboard(spark, fact_dir, str(tmp_path))
    filtered_fact = dashboard.slice_fact(
        read_fact(spark, fact_dir),
        {"Purchase_Year": [2018], "payment_type": ["boleto"]},
    )
    slicer_filters = dict(
        zip(dashboard.SLICER_COLUMNS, (["2018"], ["(all)"], ["boleto"], ["(all)"]))
    )
    cards = dashboard.slice_fact(tables["cards"], slicer_filters).drop(
        *dashboard.SLICER_COLUMNS
    )
    assert_rows(cards, collect_sorted_rows(dashboard.kpi_summary(filtered_fact)))

    def get_chart_data(name, axis, measure):
        filtered_df = dashboard.slice_fact(
            tables[name], {"Purchase_Year": ["2018"], "payment_type": ["boleto"]}
        )
        return filtered_df.filter(col(axis) != "(blank)").groupBy(axis).sum(measure)

    trend = dashboard.revenue_trend(filtered_fact)
    states = dashboard.orders_by_state(filtered_fact)
    assert_rows(
        get_chart_data("revenue_trend", "Period", "Total_Revenue"),
        collect_sorted_rows(trend.drop("Running_Revenue")),
    )
    assert_rows(
        get_chart_data("orders_by_state", "customer_state", "Order_Count"),
        collect_sorted_rows(states.drop("Share_Pct")),
    )


def test_slicer_value_matching_all_sentinel_is_treated_as_blank(spark, fact_dir):
    fact = read_fact(spark, fact_dir).limit(5).withColumn("payment_type", lit("(all)"))
    cards = dashboard.sliced_cards(fact, ["payment_type"])
    assert_rows(
        cards.select("payment_type", "Order_Count"), [("(all)", 5), ("(blank)", 5)]
    )


def test_every_order_is_routed_unchanged_to_clean_or_quarantine_table(
    spark, awkward_dir, tmp_path
):
    orders = ParquetTables(spark, awkward_dir)["market_orders"]
    clean_df, quarantine_df = quarantine_orders(orders, str(tmp_path))
    assert_rows(
        clean_df.unionByName(quarantine_df.drop("rules")), collect_sorted_rows(orders)
    )
    assert (
        clean_df.count() > 0 and quarantine_df.agg(F.min(size("rules"))).first()[0] == 1
    )


class TestFullRefresh:
    @pytest.fixture(autouse=True)
    def reports_run(self, monkeypatch):
        """Replace both report jobs, which are tested separately, with fast stubs that record their calls."""
        calls = []

        def stub_report(spark, fact_dir, report_dir, **_):
            calls.append(Path(report_dir).name)
            read_fact(spark, fact_dir).groupBy().count().write.mode(
                "overwrite"
            ).parquet(f"{report_dir}/figures")

        monkeypatch.setattr(full_refresh, "run_quality_report", stub_report)
        monkeypatch.setattr(full_refresh, "run_insight_report", stub_report)
        return calls

    @staticmethod
    def attempts(refresh):
        return [row.attempt for row in refresh.status().orderBy("step_no").collect()]

    def test_restart_resumes_from_interrupted_step(
        self, spark, tiny_dir, tmp_path, reports_run
    ):
        def fail_after_partial_write(spark, _, report_dir):
            spark.range(99).write.parquet(f"{report_dir}/figures")
            raise InterruptedError

        with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(full_refresh, "run_insight_report", fail_after_partial_write)
            FullRefresh(spark, tiny_dir, str(tmp_path)).run()
        refresh = FullRefresh(spark, tiny_dir, str(tmp_path))
        fact_files = set(tmp_path.glob("order_fact/*/*"))
        assert self.attempts(refresh) == [1, 1, None, None]

        refresh.run()
        assert self.attempts(refresh) == [1, 1, 2, 2]
        assert reports_run == ["quality_report", "insight_report"]
        assert (
            spark.read.parquet(str(tmp_path / "insight_report" / "figures")).count()
            == 1
        )
        assert set(tmp_path.glob("order_fact/*/*")) == fact_files

    def test_rebuilding_fact_invalidates_downstream_reports(
        self, spark, tiny_dir, tmp_path
    ):
        refresh = FullRefresh(spark, tiny_dir, str(tmp_path))
        refresh.run()
        (tmp_path / "order_fact" / "_SUCCESS").unlink()
        refresh.run(last_step="order_fact")
        assert self.attempts(refresh) == [2, None, None, 1]
        refresh.run()
        assert self.attempts(refresh) == [2, 3, 3, 1]

    def test_changed_export_or_option_invalidates_completed_steps(
        self, spark, awkward_dir, tiny_dir, tmp_path
    ):
        source_dir = shutil.copytree(awkward_dir, tmp_path / "sources")
        output_dir = str(tmp_path / "output")
        FullRefresh(spark, str(source_dir), output_dir).run()
        shutil.copytree(
            tiny_dir, source_dir, dirs_exist_ok=True, copy_function=shutil.copyfile
        )
        refresh = FullRefresh(spark, str(source_dir), output_dir)
        assert self.attempts(refresh) == [None] * 4
        refresh.run()
        assert (
            read_fact(spark, f"{output_dir}/order_fact").count()
            == order_fact(ParquetTables(spark, tiny_dir)).count()
        )

        refresh = FullRefresh(
            spark,
            str(source_dir),
            output_dir,
            Thresholds(1),
            (date(2020, 1, 1), date(2020, 1, 31)),
        )
        refresh.run()
        assert self.attempts(refresh) == [2, 3, 2, 3]
        assert spark.read.parquet(f"{output_dir}/date_dimension").count() == 31
        refresh.run(last_step="order_fact", anew=True)
        assert self.attempts(refresh) == [4, None, None, 3]

    def test_reports_do_not_run_when_fact_write_fails(
        self, spark, tiny_dir, tmp_path, monkeypatch, reports_run
    ):
        def fail(*_):
            raise OSError("no space left")

        monkeypatch.setattr(full_refresh, "write_fact", fail)
        with pytest.raises(OSError, match="no space left"):
            FullRefresh(spark, tiny_dir, str(tmp_path)).run()
        assert reports_run == []

    def test_validates_sources_and_columns_before_writing(
        self, spark, awkward_dir, tmp_path
    ):
        source_dir = tmp_path / "sources"
        output_dir = tmp_path / "output"
        shutil.copytree(
            awkward_dir, source_dir, ignore=shutil.ignore_patterns("sellers*")
        )
        with pytest.raises(SourceError, match="Source sellers is missing"):
            FullRefresh(spark, str(source_dir), str(output_dir)).run()
        ParquetTables(spark, awkward_dir)["sellers"].drop("seller_city").write.parquet(
            str(source_dir / "sellers.parquet")
        )
        with pytest.raises(
            SourceError, match="Source sellers lacks the column seller_city"
        ):
            FullRefresh(spark, str(source_dir), str(output_dir)).run()
        assert not output_dir.exists()
