"""Tests for CSV I/O and source discovery. The malformed files used here are synthetic."""

import csv
import gzip
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from orderlens.errors import SourceError, reading
from orderlens.jobs.exports import export_csv
from orderlens.jobs.typed_load import load_typed
from orderlens.plans.source_checks import source_catalog
from orderlens.sources.catalog import Export, open_sources
from orderlens.sources.csv_files import NULL_TOKENS, read_csv, write_csv
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import assert_rows, create_df

SCHEMA = {"id": "int", "text": "string"}
TEXTS = [text for text in EDGE_CASE_TEXTS if text not in ("", *NULL_TOKENS)] + [
    "x" * 100_000
]
ANY_TEXT = st.text(st.sampled_from('",\r\n\\ #\0a\N{BYTE ORDER MARK}')) | st.text()


def write_csv_file(folder: Path, content: str, filename: str = "table.csv") -> str:
    (folder / filename).write_bytes(content.encode("utf-8"))
    return str(folder / filename)


@pytest.mark.parametrize("line_breaks", [True, False])
def test_read_csv_resolves_columns_by_name_with_byte_order_mark(
    spark, tmp_path, line_breaks
):
    path = write_csv_file(
        tmp_path, '\N{BYTE ORDER MARK}text,extra.column,id\n"a ""b"", c",x,1\n007,y,2.0'
    )
    df = read_csv(spark, path, {**SCHEMA, "absent": "string"}, line_breaks)
    assert df.dtypes == list(SCHEMA.items())
    assert_rows(df, [(1, 'a "b", c'), (2, "007")])


def test_read_csv_ignores_unnamed_index_column(spark, tmp_path):
    assert_rows(
        read_csv(spark, write_csv_file(tmp_path, ",id,text\n0,5,a\n"), SCHEMA),
        [(5, "a")],
    )


def test_read_csv_parses_quoted_and_unquoted_null_tokens_without_trimming(
    spark, tmp_path
):
    null_values = ["", '""', *NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS)]
    lines = [
        "a,b,c",
        *(f"{token},{token},{token}" for token in null_values),
        " NA,inf,x",
        " ,1.5,3",
    ]
    path = write_csv_file(tmp_path, "\n".join(lines))
    df = read_csv(spark, path, {"a": "string", "b": "double", "c": "bigint"})
    assert_rows(
        df,
        [(None, None, None)] * len(null_values) + [(" NA", None, None), (" ", 1.5, 3)],
    )


def test_read_csv_infers_types_without_schema(spark, tmp_path):
    df = read_csv(spark, write_csv_file(tmp_path, "n,x,text\n1,2.5,a\nNA,N/A,NA\n"))
    assert df.dtypes == [("n", "bigint"), ("x", "double"), ("text", "string")]
    assert_rows(df, [(1, 2.5, "a"), (None, None, None)])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_parses_stdlib_csv_output(spark, tmp_path, line_end):
    with open(tmp_path / "table.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([SCHEMA, *enumerate(TEXTS)])
    assert_rows(read_csv(spark, str(tmp_path / "table.csv"), SCHEMA), enumerate(TEXTS))


def test_write_csv_output_is_readable_by_stdlib_csv(spark, tmp_path):
    write_csv(
        create_df(spark, "id int, text string", enumerate([*TEXTS, None])),
        str(tmp_path),
        byte_order_mark=True,
    )
    text_by_id = {}
    for part_file in tmp_path.glob("part-*"):
        assert part_file.read_text("utf-8").startswith("\N{BYTE ORDER MARK}id,text")
        with open(part_file, encoding="utf-8-sig", newline="") as file:
            text_by_id |= {int(row["id"]): row["text"] for row in csv.DictReader(file)}
    assert text_by_id == dict(enumerate([*TEXTS, ""]))


@settings(max_examples=8, deadline=None, database=None, phases=[Phase.generate])
@given(st.lists(st.tuples(ANY_TEXT, ANY_TEXT), min_size=60))
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, rows):
    df = create_df(spark, "first string, last string", rows)
    output_dir = str(tmp_path_factory.mktemp("csv"))
    expected = [
        [None if text in ("", *NULL_TOKENS) else text for text in row] for row in rows
    ]
    assert_rows(export_csv(df, output_dir), expected)


@pytest.mark.parametrize(
    "second_part", ["text,id\nb,2\n", "id,text\n2,b,surplus\n", "id,text\n2\n"]
)
@pytest.mark.parametrize("gap", [" ", "\n"])
def test_part_file_with_header_mismatch_raises_source_error(
    spark, tmp_path, second_part, gap
):
    write_csv_file(
        tmp_path, f'id,text\n1,"the longer{gap}and so the first part"\n', "a.csv"
    )
    write_csv_file(tmp_path, second_part, "b.csv")
    with pytest.raises(SourceError, match="Source notes cannot be read"), reading(
        "notes"
    ):
        read_csv(spark, str(tmp_path), SCHEMA).collect()


def test_open_sources_resolves_compressed_and_renamed_files(spark, tmp_path):
    (tmp_path / "sellers.csv.gz").write_bytes(
        gzip.compress(b"seller_zip_code_prefix,seller_id\n01043,s\n")
    )
    write_csv_file(tmp_path, "product_id\np\n", "catalogue.txt")
    sources = open_sources(
        spark,
        Export(str(tmp_path), {"products": "catalogue.txt"}),
        ["sellers", "products"],
    )
    assert_rows(sources["sellers"], [("s", "01043")])
    assert_rows(sources["products"], [("p",)])


@pytest.mark.parametrize("content", ["", "not,a\nlist,of sellers\n"])
def test_source_missing_all_expected_columns_raises_source_error(
    spark, tmp_path, content
):
    write_csv_file(tmp_path, content, "sellers.csv")
    with pytest.raises(SourceError, match="Source sellers cannot be read"):
        open_sources(spark, str(tmp_path), ["sellers"])


@pytest.mark.parametrize(
    "texts",
    [["plain", 'a "b", c'], [*TEXTS[:-1], "line\n" * 4000]],
    ids=["one line", "several"],
)
def test_read_csv_parses_large_file_in_parallel(spark, tmp_path, configure, texts):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = list(enumerate([*texts * 5, *texts[:-1] * (8000 // len(texts[:-1]))]))
    with open(tmp_path / "table.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([SCHEMA, *rows])
    df = read_csv(spark, str(tmp_path / "table.csv"), SCHEMA)
    assert_rows(df, rows)
    assert (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < len(rows) / 4
    )


def test_multiline_csv_keeps_one_partition_per_input_split(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "800",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    path = write_csv_file(tmp_path, 'id,text\n1,"a\nb"\n' + "2,plain\n" * 1998)
    partition_sizes = (
        read_csv(spark, path, SCHEMA).groupBy(spark_partition_id()).count()
    )
    n_rows, max_partition_size = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert n_rows == 1999 and max_partition_size == 100


def test_unescaped_quote_is_literal_or_raises_but_never_merges_records(spark, tmp_path):
    inner_quote_path = write_csv_file(
        tmp_path, 'id,text\n1,5" nail\n2,"a\nb"\n3,6" nail\n', "inner.csv"
    )
    assert_rows(
        read_csv(spark, inner_quote_path, SCHEMA),
        [(1, '5" nail'), (2, "a\nb"), (3, '6" nail')],
    )
    trailing_quote_path = write_csv_file(
        tmp_path, 'id,text\n1,5"\n2,6"\n', "trailing.csv"
    )
    with pytest.raises(SourceError, match="stray quote"), reading("nails"):
        read_csv(spark, trailing_quote_path, SCHEMA).collect()
    assert_rows(
        read_csv(spark, trailing_quote_path, SCHEMA, line_breaks=False),
        [(1, '5"'), (2, '6"')],
    )


@pytest.fixture
def untidy_export(tmp_path):
    payments = [
        "order_id,payment_installments,payment_value,a.note",
        "a,2.0,1.5,x",
        'b,3.7,"12,50",',
        "c,NA,,x",
    ]
    write_csv_file(tmp_path, "\n".join(payments), "p")
    timestamps = ["2017-01-02 03:04:05", "15/10/2017 00:30", "30/02/2017 10:00", "N/A"]
    write_csv_file(
        tmp_path, "\n".join(["review_creation_date", *timestamps]), "order_reviews.csv"
    )
    return Export(
        str(tmp_path),
        {"order_payments": "p"},
        time_layouts={"order_reviews": ["dd/MM/yyyy HH:mm"]},
    )


def test_source_catalog_reports_raw_shape_and_null_counts(spark, untidy_export):
    null_counts = {
        "order_id": 0,
        "payment_installments": 1,
        "payment_value": 1,
        "a.note": 1,
    }
    expected = [
        ("order_payments", column, 3, 4, n) for column, n in null_counts.items()
    ]
    assert_rows(source_catalog(untidy_export.open(spark, ["order_payments"])), expected)


def test_load_typed_reports_all_unparsable_values(spark, untidy_export, tmp_path):
    profile = load_typed(
        spark,
        untidy_export,
        str(tmp_path / "typed"),
        ["order_payments", "order_reviews"],
    )
    assert_rows(
        profile,
        [
            ("order_payments", "order_id", True, 3, 4, 0, 0),
            ("order_payments", "payment_installments", True, 3, 4, 1, 1),
            ("order_payments", "payment_value", True, 3, 4, 1, 1),
            ("order_payments", "a.note", False, 3, 4, 1, 0),
            ("order_reviews", "review_creation_date", True, 4, 1, 1, 1),
        ],
    )
    tables = {
        table_dir.name: spark.read.parquet(str(table_dir))
        for table_dir in (tmp_path / "typed").iterdir()
    }
    assert_rows(
        tables["order_payments"],
        [("a", 2, 1.5, "x"), ("b", None, None, None), ("c", None, None, "x")],
    )
    assert_rows(
        tables["order_reviews"].dropna(),
        [(datetime(2017, 1, 2, 3, 4, 5),), (datetime(2017, 10, 15, 0, 30),)],
    )
    assert_rows(
        tables["unparsable_values"].drop("source"),
        [
            ("payment_installments", "3.7"),
            ("payment_value", "12,50"),
            ("review_creation_date", "30/02/2017 10:00"),
        ],
    )


def test_open_sources_normalizes_custom_timestamp_formats(spark, untidy_export):
    reviews = open_sources(spark, untidy_export, ["order_reviews"])["order_reviews"]
    assert_rows(
        reviews,
        [
            ("2017-01-02 03:04:05",),
            ("2017-10-15 00:30:00",),
            ("30/02/2017 10:00",),
            (None,),
        ],
    )
