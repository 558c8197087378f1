"""Read and deduplicate file streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from orderlens.sources.schemas import TABLE_SCHEMAS, to_ddl
from orderlens.storage.files import is_file

# Limits how much must be reprocessed after a failure, even when catching up on a large backlog.
MAX_FILES_PER_BATCH = 1000


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read a directory of incoming Parquet files, or a single file, as a stream with the table's declared schema."""
    if is_file(spark, path):
        # The streaming file source requires a directory or a glob, so use a glob that matches only this file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name])).option(
        "maxFilesPerTrigger", max_files_per_batch
    )
    return reader.parquet(path)


def deduplicate_within_partitions(
    stream_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep one row per key and input partition ID over the lifetime of the stream.

    Streaming `dropDuplicates` does no partial aggregation before its shuffle, so a heavily duplicated key would
    overload one task. Salting by the input partition ID, which is stable across retries, spreads out the duplicates.
    """
    salted_df = stream_df.withColumn("_salt", spark_partition_id())
    return salted_df.dropDuplicates([*keys, "_salt"]).drop("_salt")


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep exactly one row per key, regardless of how often or how late duplicates arrive."""
    return deduplicate_within_partitions(stream_df, keys).dropDuplicates(list(keys))
