"""Tables maintained by streaming queries, with exactly-once semantics.

The stream's checkpoint is stored in the table's directory, so the two cannot get out of sync.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderlens.storage.files import exists, is_complete, list_names

# There is no watermark, so state is never evicted. RocksDB keeps it on disk instead of on the executor heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SNAPSHOT, _CHANGES = "snapshot", "changes"

_query_start_lock = Lock()


@contextmanager
def _apply_state_store_conf(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily apply the state store defaults, which a query copies at startup. User settings take precedence."""
    with _query_start_lock:
        query_conf = {
            name: spark.conf.get(name, default)
            for name, default in _STATE_STORE_CONF.items()
        }
        if partitions:
            query_conf["spark.sql.shuffle.partitions"] = str(partitions)
        original_conf = {name: spark.conf.get(name, None) for name in query_conf}
        try:
            for name, value in query_conf.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def _create_empty_like(stream_df: DataFrame) -> DataFrame:
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in stream_df.schema
    )
    return stream_df.sparkSession.range(0).select(*null_columns)


@dataclass(frozen=True)
class StreamingTable(ABC):
    """A table stored in `folder` and updated from the streaming DataFrame `feed`."""

    feed: DataFrame
    folder: str

    def start(
        self, interval: str | None = None, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Trigger every `interval` if given; otherwise process the available data and stop.

        The number of state partitions is fixed on the first start and defaults to the number of shuffle partitions.
        Each partition adds a commit per batch, so set `state_partitions` according to the expected data volume.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self._writer()
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with _apply_state_store_conf(self.feed.sparkSession, state_partitions):
            return writer.start()

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available data, stop, and return the table."""
        self.start(state_partitions=state_partitions).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer that writes `feed` to `_data_dir`."""

    @property
    def _data_dir(self) -> str:
        return f"{self.folder}/data"


@dataclass(frozen=True)
class AppendOnlyTable(StreamingTable):
    """A table that appends rows unchanged. Spark's file sink logs its files, so replaying a batch is idempotent."""

    def read(self) -> DataFrame:
        spark = self.feed.sparkSession
        if not exists(spark, self._data_dir):
            return _create_empty_like(self.feed)
        return spark.read.schema(self.feed.schema).parquet(self._data_dir)

    def _writer(self) -> DataStreamWriter:
        return self.feed.writeStream.format("parquet").option("path", self._data_dir)


@dataclass(frozen=True)
class UpsertTable(StreamingTable):
    """A table with one row per key, upserted on each micro-batch.

    `prepare` converts a micro-batch to the table's schema, and `merge` reduces those rows to one per key,
    for example by summing them or keeping the latest. The result of `merge` must not depend on how its input
    was batched. `present` transforms the merged rows into the view returned to readers.

    Each batch writes only its own merged changes, so its cost scales with the batch size, not the table size. Every
    `snapshot_every` batches a full snapshot is written instead, and readers merge the latest snapshot with the
    changes after it. Each batch has its own directory, which is overwritten on retry. Directories older than the
    second-latest snapshot are never read again and can be cleaned up by a storage retention policy.
    """

    merge: Callable[[DataFrame], DataFrame]
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df
    present: Callable[[DataFrame], DataFrame] = lambda df: df
    snapshot_every: int = 20

    def read(self) -> DataFrame:
        batch_dirs = self._current_parts()
        if not batch_dirs:
            return self.present(self.merge(self.prepare(_create_empty_like(self.feed))))
        df = self.feed.sparkSession.read.parquet(*batch_dirs)
        return self.present(df if len(batch_dirs) == 1 else self.merge(df))

    def _writer(self) -> DataStreamWriter:
        return self.feed.writeStream.foreachBatch(self._write_batch)

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        df = self.prepare(batch_df)
        previous_dirs = self._current_parts(before=batch_id)
        batch_type = (
            _CHANGES if 0 < len(previous_dirs) < self.snapshot_every else _SNAPSHOT
        )
        if previous_dirs and batch_type == _SNAPSHOT:
            df = df.unionByName(batch_df.sparkSession.read.parquet(*previous_dirs))
        self.merge(df).write.mode("overwrite").parquet(
            f"{self._data_dir}/{batch_id:012d}-{batch_type}"
        )

    def _current_parts(self, before: float = float("inf")) -> list[str]:
        """List the completed batch directories with IDs below `before`, from the newest back to the last snapshot."""
        spark, batch_dirs = self.feed.sparkSession, []
        for name in reversed(list_names(spark, self._data_dir)):
            batch_id, _, batch_type = name.partition("-")
            batch_dir = f"{self._data_dir}/{name}"
            if (
                batch_type in (_SNAPSHOT, _CHANGES)
                and int(batch_id) < before
                and is_complete(spark, batch_dir)
            ):
                batch_dirs.append(batch_dir)
                if batch_type == _SNAPSHOT:
                    break
        return batch_dirs
