"""Intermediate results, kept where they outlive any executor: in the folder named by `spark.checkpoint.dir`."""

import uuid
from dataclasses import dataclass, field

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from orderlens.storage.files import check_replaceable, resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Codec for tables that consist mostly of IDs, which Spark's default codec fails to compress.
HIGH_COMPRESSION_CODEC = "zstd"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's shared scratch directory, which must be configured except in local mode.

    Local mode falls back to the application's temporary directory, which Spark deletes on shutdown.
    """
    context = spark.sparkContext
    scratch_root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if not scratch_root:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        scratch_root = SparkFiles.getRootDirectory()
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(scratch_root)
    return scratch_root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_session_dir(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory that is deleted when the application exits."""
    path = new_scratch_path(spark, prefix)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a reliable checkpoint, to avoid recomputing results that are reused."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def save_table(df: DataFrame, table_dir: str, codec: str | None = None) -> DataFrame:
    """Overwrite `table_dir` with the DataFrame as Parquet and read it back.

    `codec` defaults to the session's compression codec.
    """
    check_replaceable(df.sparkSession, table_dir)
    df.write.mode("overwrite").parquet(table_dir, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(table_dir)


def checkpoint_as_table(df: DataFrame) -> DataFrame:
    """Checkpoint to a Parquet table, giving the planner an accurate size for broadcast join decisions."""
    return save_table(df, create_session_dir(df.sparkSession, "measured"))


@dataclass
class Workspace:
    """A new scratch directory for one run's temporary tables. The library only deletes directories it created."""

    spark: SparkSession
    purpose: str
    codec: str | None = None
    path: str = field(init=False)

    def __post_init__(self) -> None:
        self.path = new_scratch_path(self.spark, self.purpose)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize the DataFrame as a table in this workspace and read it back."""
        return save_table(df, f"{self.path}/{name}", self.codec)

    def discard(self) -> None:
        """Delete the workspace directory and all of its contents."""
        file_system, hadoop_path = resolve_hadoop_path(self.spark, self.path)
        file_system.delete(hadoop_path, True)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()
