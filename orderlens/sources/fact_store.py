"""Storage for the order fact table: plain Parquet partitioned by purchase month, readable by any tool.

Concurrent writers are not supported.
"""

import math
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, spark_partition_id

from orderlens.errors import SourceError, reading
from orderlens.functions.times import month_index, month_label
from orderlens.operators.grouping import select_constants
from orderlens.operators.skew import get_shuffle_partitions
from orderlens.sources.csv_files import read_csv
from orderlens.sources.schemas import FACT_SCHEMA, Schema, to_ddl
from orderlens.storage.files import (
    SUCCESS_MARKER,
    check_replaceable,
    exists,
    list_names,
    read_metadata,
    input_size_exceeds,
    write_record,
)
from orderlens.storage.scratch import HIGH_COMPRESSION_CODEC, Workspace, save_table

PARTITION_COLUMN = "purchase_month"
UNKNOWN_MONTH = "unknown"

# Maximum input size at which the fact table is rebalanced by month before writing.
MAX_GATHERED_BYTES = 2**28

_PENDING_COMMIT_FILE = "_pending.json"
_PARTITIONS_PER_SALT = 8

# Each write task sorts its rows by month, and during the sort a row takes about eight times its on-disk size.
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_COPY_SPLIT_SIZE = "32m"

# Directory of the ledger tables that track what was merged. Spark's readers skip names with a leading underscore.
_LEDGER_DIR = "_merged"


def partition_month() -> Column:
    """Return a fact row's partition value: its purchase month as yyyy-MM, or `UNKNOWN_MONTH`."""
    return coalesce(
        month_label(month_index("Purchase_Year", "Purchase_Month_Num")),
        lit(UNKNOWN_MONTH),
    )


def _rebalance_by_month(fact_df: DataFrame) -> DataFrame:
    """Rebalance by month so that small months are coalesced into few files and large ones are split into many.

    Rebalancing is based on compressed size, so a salt is needed to split months that are mostly duplicates.
    """
    n_salts = math.ceil(
        get_shuffle_partitions(fact_df.sparkSession) / _PARTITIONS_PER_SALT
    )
    salted_df = fact_df.withColumns(
        {PARTITION_COLUMN: partition_month(), "_salt": spark_partition_id() % n_salts}
    )
    return salted_df.hint("rebalance", PARTITION_COLUMN, "_salt").drop("_salt")


def _write_months(rows: DataFrame, folder: str, overwrite_mode: str = "static") -> None:
    writer = rows.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.parquet(
        folder, partitionBy=PARTITION_COLUMN, compression=HIGH_COMPRESSION_CODEC
    )


@contextmanager
def _limit_split_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the input split size so that tasks can rewrite stored partitions without spilling."""
    original_split_size = spark.conf.get(_SPLIT_SETTING)
    spark.conf.set(_SPLIT_SETTING, _COPY_SPLIT_SIZE)
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_SETTING, original_split_size)


def write_fact(fact_df: DataFrame, fact_dir: str) -> None:
    """Write the fact table, overwriting all existing data.

    For a small input, each task holds only a few rows per month, so the data is rebalanced first. A large input is
    written directly, one file per task and month, which avoids shuffling the rows when they are widest.
    """
    check_replaceable(fact_df.sparkSession, fact_dir)
    is_large = input_size_exceeds(fact_df, MAX_GATHERED_BYTES)
    _write_months(
        (
            fact_df.withColumn(PARTITION_COLUMN, partition_month())
            if is_large
            else _rebalance_by_month(fact_df)
        ),
        fact_dir,
    )


def _read_months(spark: SparkSession, fact_dir: str) -> DataFrame:
    return spark.read.schema(
        to_ddl({**FACT_SCHEMA, PARTITION_COLUMN: "string"})
    ).parquet(fact_dir)


def _list_data_entries(spark: SparkSession, fact_dir: str) -> list[str]:
    """List the fact table's data files or partition directories. A table written with no rows has none."""
    names = list_names(spark, fact_dir)
    data_entries = [name for name in names if not name.startswith(("_", "."))]
    if not data_entries and SUCCESS_MARKER not in names:
        raise SourceError(f"There is no order fact at {fact_dir}. Build it first.")
    if SUCCESS_MARKER not in names and any(
        name.startswith(("part-", f"{PARTITION_COLUMN}=")) for name in data_entries
    ):
        raise SourceError(
            f"The order fact at {fact_dir} was not written to its end. Build it again."
        )
    return data_entries


def read_fact(spark: SparkSession, fact_dir: str) -> DataFrame:
    """Read the fact table from Parquet or a CSV export, with whichever columns are present."""
    if read_metadata(spark, f"{fact_dir}/{_PENDING_COMMIT_FILE}"):
        raise SourceError(
            f"A change to the order fact at {fact_dir} is unfinished. Run that job again."
        )
    data_entries = _list_data_entries(spark, fact_dir)
    if not data_entries:
        return _read_months(spark, fact_dir).drop(PARTITION_COLUMN)
    with reading(fact_dir):
        if any(".csv" in name for name in data_entries):
            return read_csv(spark, fact_dir, FACT_SCHEMA)
        return spark.read.parquet(fact_dir).drop(PARTITION_COLUMN)


def read_ledger(
    spark: SparkSession, fact_dir: str, name: str, schema: Schema
) -> DataFrame:
    """Read a ledger table written by `commit_partitions`, or return an empty DataFrame if it does not exist yet."""
    ledger_dir = f"{fact_dir}/{_LEDGER_DIR}/{name}"
    if not exists(spark, ledger_dir):
        return select_constants(
            spark,
            *(
                lit(None).cast(data_type).alias(column)
                for column, data_type in schema.items()
            ),
        ).limit(0)
    return spark.read.schema(to_ddl(schema)).parquet(ledger_dir)


def _finish_pending_commit(spark: SparkSession, fact_dir: str) -> None:
    """Copy the staged partitions and ledgers into the table if a commit is pending. This is idempotent."""
    pending = read_metadata(spark, f"{fact_dir}/{_PENDING_COMMIT_FILE}")
    if not pending:
        return
    staged_df = _read_months(spark, pending["staged"])
    with _limit_split_size(spark):
        _write_months(staged_df, fact_dir, "dynamic")
    empty_partitions = {
        f"{PARTITION_COLUMN}={month}" for month in pending["months"]
    } - set(list_names(spark, pending["staged"]))
    for partition in sorted(empty_partitions):
        staged_df.drop(PARTITION_COLUMN).limit(0).write.mode("overwrite").parquet(
            f"{fact_dir}/{partition}"
        )
    for name in list_names(spark, f"{pending['staged']}/{_LEDGER_DIR}"):
        ledger = spark.read.parquet(f"{pending['staged']}/{_LEDGER_DIR}/{name}")
        save_table(ledger, f"{fact_dir}/{_LEDGER_DIR}/{name}", HIGH_COMPRESSION_CODEC)
    write_record(spark, f"{fact_dir}/{_PENDING_COMMIT_FILE}", None)


def open_for_update(spark: SparkSession, fact_dir: str) -> DataFrame:
    """Finish any commit left pending by an interrupted job, and return the fact table with its `PARTITION_COLUMN`."""
    if not all(
        name.startswith(f"{PARTITION_COLUMN}=")
        for name in _list_data_entries(spark, fact_dir)
    ):
        raise SourceError(
            f"The order fact at {fact_dir} is not stored by month, so it can only be rebuilt."
        )
    _finish_pending_commit(spark, fact_dir)
    return _read_months(spark, fact_dir)


def commit_partitions(
    rows: DataFrame,
    fact_dir: str,
    months: Collection[str],
    ledgers: Mapping[str, DataFrame],
    retained_df: DataFrame | None = None,
) -> None:
    """Overwrite the partitions for `months` with `rows` and replace the given ledgers. Other partitions are untouched.

    Existing rows in those partitions are preserved only if passed in `retained_df`. They are already partitioned by
    month, so they are copied without a shuffle.

    The rows and ledgers may be derived from the stored ones. Everything is staged and the pending commit is recorded
    before the table is modified, so an interrupted job either changes nothing or is rolled forward by the next
    `open_for_update`.
    """
    spark = rows.sparkSession
    staging = Workspace(spark, "fact-change", HIGH_COMPRESSION_CODEC)
    new_df = _rebalance_by_month(rows)
    with _limit_split_size(spark):
        _write_months(
            new_df if retained_df is None else new_df.unionByName(retained_df),
            staging.path,
        )
    for name, ledger in ledgers.items():
        staging.save(ledger.hint("rebalance"), f"{_LEDGER_DIR}/{name}")
    write_record(
        spark,
        f"{fact_dir}/{_PENDING_COMMIT_FILE}",
        {"staged": staging.path, "months": sorted(months)},
    )
    _finish_pending_commit(spark, fact_dir)
    staging.discard()
