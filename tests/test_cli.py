"""Tests that each CLI command dispatches to the correct job."""

import pytest

from orderlens.cli import main
from orderlens.sources.csv_files import write_csv
from orderlens.sources.tables import ParquetTables


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out

    return run_command


@pytest.fixture(scope="module")
def exports(spark, tiny_dir, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    for name, df in ParquetTables(spark, tiny_dir).items():
        write_csv(df, str(export_dir / f"{name}.csv"))
    return export_dir


def count(spark, folder):
    return spark.read.parquet(str(folder)).count()


def test_builds_quality_and_insight_reports_from_csv_exports(run, exports, tmp_path):
    fact_dir = tmp_path / "fact"
    assert "geolocation_lat" in run("catalog", exports)
    assert "16_tbl_analytics_final" in run(
        "etl", exports, fact_dir, "--file", "sellers", "sellers.csv"
    )
    assert "Nulls per column" in run("quality-report", fact_dir, tmp_path / "quality")
    assert "Orders per month" in run("insight-report", fact_dir, tmp_path / "insights")


def test_writes_updates_and_publishes_fact_table(spark, run, exports, tmp_path):
    fact_dir = tmp_path / "order_fact"
    assert "date_dimension" in run(
        "refresh", exports, tmp_path, "--last-step", "order_fact"
    )
    run("reload-month", exports, fact_dir, "2018-09")
    assert "2018-10" in run("merge", exports, fact_dir)
    run("dashboard", fact_dir, tmp_path / "dashboard")
    run("sample", fact_dir, tmp_path / "sample")
    assert count(spark, tmp_path / "dashboard" / "cards") > 0 and any(
        (tmp_path / "sample").glob("*.csv")
    )


def test_late_arriving_rows_are_merged_once_per_file(spark, run, tiny_dir, tmp_path):
    run(
        "refresh",
        tiny_dir,
        tmp_path,
        "--last-step",
        "order_fact",
        "--slow-ship-days",
        "9",
    )
    (order_id,) = (
        spark.read.parquet(str(tmp_path / "order_fact")).select("order_id").first()
    )
    (tmp_path / "late.csv").write_text(
        f"order_id,review_score,review_creation_date\n{order_id},1,01/01/2019\n"
    )
    command = (
        "merge-late",
        tiny_dir,
        tmp_path / "order_fact",
        "order_reviews",
        tmp_path / "late.csv",
    )
    assert "none" not in run(*command, "--time-layout", "order_reviews", "dd/MM/yyyy")
    assert "none" in run(*command)


@pytest.mark.parametrize(
    ("command", "table"), [("load", "order_items"), ("history", ""), ("star", "sales")]
)
def test_writes_tables_for_downstream_tools(
    spark, run, tiny_dir, tmp_path, command, table
):
    run(command, tiny_dir, tmp_path)
    assert count(spark, tmp_path / table) > 0


def test_calendar_and_quarantine(run, exports, tmp_path):
    run(
        "calendar",
        tmp_path / "dates",
        "--first-day",
        "2020-02-28",
        "--last-day",
        "2020-03-01",
    )
    (part_file,) = (tmp_path / "dates").glob("part-*")
    assert [line[:10] for line in part_file.read_text().splitlines()[1:]] == [
        "2020-02-28",
        "2020-02-29",
        "2020-03-01",
    ]
    assert "in quarantine" in run("quarantine", exports, tmp_path / "orders")


@pytest.mark.parametrize("model", ["delivery", "reviews"])
def test_training_and_scoring_run_as_separate_commands(
    spark, run, tiny_dir, tmp_path, model
):
    run(f"train-{model}", tiny_dir, tmp_path / "model", "--cutoff", "2018-08-01")
    run(
        f"score-{model}",
        tiny_dir,
        tmp_path / "model",
        tmp_path / "scores",
        "--cutoff",
        "2018-08-01",
    )
    assert count(spark, tmp_path / "scores") > 0


def test_stream_stops_after_processing_available_data(spark, run, tiny_dir, tmp_path):
    run("stream", "category_revenue", tiny_dir, tmp_path)
    assert count(spark, tmp_path / "data" / "000000000000-snapshot") > 0


def test_query_prints_or_saves_results(spark, run, tiny_dir, tmp_path):
    assert "Very Slow" in run("query", "speed_distribution", tiny_dir)
    run("query", "speed_distribution", tiny_dir, "--output-dir", tmp_path)
    assert count(spark, tmp_path) == 4


def test_missing_input_prints_error_and_returns_exit_code_1(spark, tmp_path, capsys):
    assert main(["etl", str(tmp_path), str(tmp_path / "fact")]) == 1
    assert "Source market_orders is missing" in capsys.readouterr().err
    assert main(["query", "top_states", str(tmp_path)]) == 1
    assert "Source market_orders cannot be read" in capsys.readouterr().err
