"""Shared document helpers: text sanitization, join keys, and lookups that avoid shuffling the whole corpus."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    xxhash64,
)

from orderlens.errors import reading
from orderlens.functions.columns import ColumnOrName
from orderlens.operators.bloom import BloomFilter
from orderlens.sources.tables import parquet_path
from orderlens.storage.scratch import checkpoint

# The join key combines the document id with a hash of its text, so joins stay correct with null or duplicate ids.
# The key is never null and sorts in id order, with null ids last.
KEY_COLUMNS = ["doc_key", "text_key"]
KEY_SCHEMA = "doc_key long, text_key int"

_NULL_ID_SENTINEL = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in `data_dir`."""
    with reading(name):
        return spark.read.parquet(parquet_path(data_dir, name))


def document_id() -> Column:
    """Return `doc_id` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Replace invalid UTF-8 bytes, convert null to an empty string, and alias the result as `text`."""
    return coalesce(make_valid_utf8(column), lit("")).alias("text")


def row_as_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with operator columns. Unpack it with `row.*`."""
    return struct("*").alias("row")


def select_with_key(docs: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select each document's `KEY_COLUMNS` and the given columns."""
    doc_key = coalesce(document_id(), lit(_NULL_ID_SENTINEL))
    return docs.select(
        doc_key.alias("doc_key"), F.hash("text").alias("text_key"), *columns
    )


def split_join_candidates(
    keyed_docs: DataFrame, annotations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Use a Bloom filter to split documents into those that may match `annotations` and those that can skip a join."""
    return BloomFilter.of(annotations, xxhash64(*KEY_COLUMNS)).split(
        keyed_docs, xxhash64(*KEY_COLUMNS)
    )


def left_join_by_key(keyed_docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join to a materialized table with one row per key, shuffling only the documents that may match."""
    candidates, unmatched = split_join_candidates(keyed_docs, annotations)
    return candidates.join(annotations, KEY_COLUMNS, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def anti_join_by_key(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose key is not in `excluded`, preserving all columns."""
    keys = checkpoint(excluded.select(*KEY_COLUMNS).distinct())
    candidates, unmatched = split_join_candidates(
        select_with_key(docs, row_as_struct()), keys
    )
    return unmatched.union(candidates.join(keys, KEY_COLUMNS, "left_anti")).select(
        "row.*"
    )


def lookup_documents(annotations: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    """Join each row of a materialized table to its document, deduplicating the documents by key."""
    candidates, _ = split_join_candidates(keyed_docs, annotations)
    return annotations.join(candidates.dropDuplicates(KEY_COLUMNS), KEY_COLUMNS)


def merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge each key's overlapping or adjacent [`start`, `end`) ranges into a sorted `spans` array."""
    window = Window.partitionBy(*KEY_COLUMNS).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        ranges.groupBy(*KEY_COLUMNS, "start")
        .agg(F.max("end").alias("end"))
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("after_gap").over(window))
        .groupBy(*KEY_COLUMNS, "span")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "bounds"
            )
        )
        .groupBy(*KEY_COLUMNS)
        .agg(sort_array(collect_list("bounds")).alias("spans"))
    )


def covered(spans: str) -> Column:
    """Return the total length of an array of spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
