"""Tests for the CSV ETL job, using exports written by an external tool."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from orderlens.errors import SourceError
from orderlens.jobs.etl import DEPENDENT_COLUMNS, REQUIRED_COLUMNS, run_csv_etl
from orderlens.sources.csv_files import NULL_TOKENS, write_csv
from orderlens.sources.fact_store import read_fact
from orderlens.sources.schemas import FACT_COLUMNS, SOURCE_SCHEMAS
from orderlens.sql_equivalents import sql_equivalent
from orderlens.storage.scratch import Workspace
from tests.awkward import generate_edge_case_marketplace
from tests.support import (
    assert_matches_sql,
    create_marketplace,
    collect_sorted_rows,
    run_sql,
    select,
    write_marketplace,
)

ROWS = generate_edge_case_marketplace()


def write_exports(folder: Path, without: tuple[str, ...] = ()) -> str:
    """Write source CSVs with reversed columns and one extra column, omitting the sources and columns in `without`."""
    folder.mkdir()
    for name in SOURCE_SCHEMAS.keys() - set(without):
        columns = [
            "remark",
            *(
                column
                for column in reversed(SOURCE_SCHEMAS[name])
                if column not in without
            ),
        ]
        with open(folder / f"{name}.csv", "w", encoding="utf-8", newline="") as file:
            writer = csv.DictWriter(
                file, columns, extrasaction="ignore", lineterminator="\n"
            )
            writer.writeheader()
            writer.writerows(ROWS[name])
    return str(folder)


def test_etl_builds_fact_reports_counts_and_overwrites_output(spark, tmp_path):
    normalized_rows = {
        name: [
            {
                column: value
                for column, value in row.items()
                if value not in ("", *NULL_TOKENS)
            }
            for row in rows
        ]
        for name, rows in ROWS.items()
    }
    tables_dir = write_marketplace(tmp_path / "tables", **normalized_rows)
    source_dir = write_exports(tmp_path / "exports")
    output_dir = tmp_path / "fact"

    run_csv_etl(spark, source_dir, str(output_dir))
    report = run_csv_etl(spark, source_dir, str(output_dir))

    assert_matches_sql(
        read_fact(spark, str(output_dir)), sql_equivalent("order_fact"), tables_dir
    )
    assert {
        part.read_text("utf-8").split("\n")[0] for part in output_dir.glob("part-*")
    } == {",".join(FACT_COLUMNS)}
    assert report.source_shapes == {
        name: (len(ROWS[name]), len(SOURCE_SCHEMAS[name]) + 1)
        for name in SOURCE_SCHEMAS
    }
    assert list(report.stage_counts.items()) == collect_sorted_rows(
        run_sql(sql_equivalent("stage_row_counts"), tables_dir)
    )
    assert report.skipped_columns == []
    (expected_unparsable,) = select(
        "SELECT count(order_approved_at) - count(approved_at) FROM timed_orders",
        tables_dir,
    )
    assert (
        report.unparsable_values["market_orders", "order_approved_at"],
    ) == expected_unparsable


def test_etl_compresses_intermediate_files_for_compressed_sources(
    spark, tmp_path, monkeypatch
):
    customer = {"customer_id": "c", "customer_city": 'Upper "Town",\nnorth'}
    tables = create_marketplace(
        spark,
        market_orders=[{"order_id": "a", "customer_id": "c"}],
        market_customers=[customer],
    )
    for name in SOURCE_SCHEMAS:
        write_csv(
            tables[name],
            str(tmp_path / "exports" / f"{name}.csv"),
            byte_order_mark=True,
            codec="gzip",
        )
    codecs = set()
    original_discard = Workspace.discard

    def record_codecs_and_discard(workspace):
        footers = map(pq.read_metadata, Path(workspace.path).rglob("part-*"))
        codecs.update(
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        )
        original_discard(workspace)

    monkeypatch.setattr(Workspace, "discard", record_codecs_and_discard)
    run_csv_etl(spark, str(tmp_path / "exports"), str(tmp_path / "fact"))
    assert {part.suffix for part in (tmp_path / "exports").rglob("part-*")} == {
        ".gz"
    } and codecs == {"ZSTD"}
    assert collect_sorted_rows(
        read_fact(spark, str(tmp_path / "fact")).select("customer_city")
    ) == [(customer["customer_city"],)]


def test_etl_skips_columns_with_missing_inputs_and_warns(spark, tmp_path, caplog):
    source_dir = write_exports(
        tmp_path / "exports", without=("customer_city", "product_width_cm")
    )
    report = run_csv_etl(spark, source_dir, str(tmp_path / "fact"))
    assert report.skipped_columns == ["product_volume_cm3", "customer_city"]
    assert "skipped: product_volume_cm3, customer_city" in caplog.text
    expected_columns = [
        column for column in FACT_COLUMNS if column not in report.skipped_columns
    ]
    assert read_fact(spark, str(tmp_path / "fact")).columns == expected_columns


def test_dependent_columns_match_column_lineage(awkward_dir):
    def query_fact_columns(with_clause: str = "") -> dict[str, list]:
        statement = f"{with_clause} SELECT * FROM ({sql_equivalent('order_fact')}) ORDER BY order_id"
        return run_sql(statement, awkward_dir).to_pydict()

    baseline_fact = query_fact_columns()
    for source, schema in SOURCE_SCHEMAS.items():
        for column in schema.keys() - set(REQUIRED_COLUMNS):
            null_column_sql = f"SELECT * REPLACE (nullif({column}, {column}) AS {column}) FROM {source}"
            modified_fact = query_fact_columns(f"WITH {source} AS ({null_column_sql})")
            affected_columns = {
                name
                for name in baseline_fact
                if baseline_fact[name] != modified_fact[name]
            }
            assert affected_columns == set(DEPENDENT_COLUMNS.get(column, ())), column


@pytest.mark.parametrize(
    ("without", "message"),
    [
        ("geolocation", "Source geolocation is missing"),
        ("order_status", "market_orders lacks the column order_status"),
    ],
)
def test_missing_source_or_required_column_fails_before_write(
    spark, tmp_path, without, message
):
    with pytest.raises(SourceError, match=message):
        run_csv_etl(
            spark,
            write_exports(tmp_path / "exports", (without,)),
            str(tmp_path / "fact"),
        )
    assert not (tmp_path / "fact").exists()


@pytest.mark.parametrize("source", ["order_reviews", "geolocation"])
def test_etl_reports_truncated_source_and_preserves_previous_output(
    spark, tmp_path, source
):
    source_dir = write_exports(tmp_path / "exports")
    previous_output = tmp_path / "fact" / "part-0.csv"
    previous_output.parent.mkdir()
    previous_output.write_text("order_id\na\n")
    with open(f"{source_dir}/{source}.csv", "a", encoding="utf-8") as file:
        # Synthetic test data: a record truncated after its second field.
        file.write("x,2018")
    with pytest.raises(SourceError, match=f"Source {source} cannot be read"):
        run_csv_etl(spark, source_dir, str(previous_output.parent))
    assert previous_output.exists()


def test_etl_refuses_to_overwrite_source_directory(spark, tmp_path):
    source_dir = write_exports(tmp_path / "exports")
    with pytest.raises(FileExistsError, match="category_translation.csv"):
        run_csv_etl(spark, source_dir, source_dir)
    assert len(list(Path(source_dir).iterdir())) == len(SOURCE_SCHEMAS)


def test_etl_propagates_write_failure(spark, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(Py4JJavaError):
        run_csv_etl(
            spark, write_exports(tmp_path / "exports"), str(tmp_path / "file" / "fact")
        )
