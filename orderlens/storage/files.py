"""Helpers for small files stored alongside tables, on any file system Spark is configured for."""

import json
import re
from collections.abc import Iterable
from contextlib import closing
from itertools import accumulate
from typing import Any
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Expected entries in a table directory: part files, partitions, metadata, checksums and leftovers of failed writes.
_TABLE_ENTRY_PATTERN = re.compile(r"part-.*|\w+=.*|_.*|\..*\.crc|\.spark-staging-.*")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a URI with scheme and authority, so readers can resolve it without Spark's configuration."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def is_complete(spark: SparkSession, table_dir: str) -> bool:
    """Return whether the directory contains the success marker of a completed write."""
    return exists(spark, f"{table_dir}/{SUCCESS_MARKER}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def input_size_exceeds(df: DataFrame, threshold_bytes: int) -> bool:
    """Return whether the total size of the DataFrame's input files exceeds `threshold_bytes`."""
    input_files = (
        resolve_hadoop_path(df.sparkSession, unquote(uri)) for uri in df.inputFiles()
    )
    sizes = (
        file_system.getFileStatus(hadoop_path).getLen()
        for file_system, hadoop_path in input_files
    )
    return any(total > threshold_bytes for total in accumulate(sizes))


def check_replaceable(spark: SparkSession, table_dir: str) -> None:
    """Raise if overwriting the directory would delete non-table files, such as the job's own source data."""
    unexpected_entries = [
        name
        for name in list_names(spark, table_dir)
        if not _TABLE_ENTRY_PATTERN.fullmatch(name)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{table_dir} holds {unexpected_entries[0]}, which is not part of a table. Choose another folder."
        )


def write_bytes(spark: SparkSession, path: str, chunks: Iterable[bytes]) -> None:
    """Create or overwrite a file, writing one chunk at a time."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        for chunk in chunks:
            stream.write(chunk)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a UTF-8 text file."""
    write_bytes(spark, path, [text.encode("utf-8")])


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


def write_record(spark: SparkSession, path: str, record: dict[str, Any] | None) -> None:
    """Write a JSON metadata record for the job's next run. Pass `None` to clear it."""
    write_text(spark, path, json.dumps(record))


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read the metadata saved by `write_record`, or return `None` if it is missing, cleared or partially written."""
    if not exists(spark, path):
        return None
    try:
        return json.loads(read_text(spark, path))
    except json.JSONDecodeError:
        return None
