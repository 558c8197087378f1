"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.schemas import TABLE_SCHEMAS, Schema, to_ddl
from orderlens.sql_equivalents import with_shared_ctes

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

Rows = Sequence[Mapping[str, object]]


def create_arrow_table(schema: Schema, rows: Rows) -> pa.Table:
    """Create an Arrow table with the given schema, filling columns missing from a row with null."""
    unknown_columns = {name for row in rows for name in row} - set(schema)
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def create_df(
    spark: SparkSession, columns: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """A DataFrame from tuples, with columns written like "name string, n int"."""
    schema = dict(column.split() for column in columns.split(","))
    return spark.createDataFrame(
        create_arrow_table(
            schema, [dict(zip(schema, row, strict=True)) for row in rows]
        ),
        columns,
    )


def create_marketplace(spark: SparkSession, **rows: Rows) -> dict[str, DataFrame]:
    """Create a DataFrame for each marketplace table. Tables omitted from `rows` are empty."""
    return {
        name: spark.createDataFrame(
            create_arrow_table(schema, rows.get(name, [])), to_ddl(schema)
        )
        for name, schema in TABLE_SCHEMAS.items()
    }


def write_marketplace(folder: Path, **rows: Rows) -> str:
    """Write each marketplace table as Parquet and return the directory path. Tables omitted from `rows` are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted deterministically by value."""
    if isinstance(result, DataFrame):
        return sort_rows(map(tuple, result.collect()))
    return sort_rows(zip(*(column.to_pylist() for column in result.columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort by non-float columns first so that floating-point error does not reorder rows."""

    def sort_key(row: Sequence) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _same_value(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return actual == expected


def assert_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    columns = [(name, ARROW_TYPES[dtype]) for name, dtype in actual.dtypes]
    assert columns == [
        (field.name, field.type) for field in expected.schema
    ], f"{columns} instead of {expected.schema}"
    assert_rows(actual, collect_sorted_rows(expected))


def select(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query and return its sorted rows. The query may reference shared CTEs such as `fact`."""
    return collect_sorted_rows(run_sql(with_shared_ctes(sql), data_dir))
