"""Run the package's NumPy and Arrow batch functions inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import orderlens
from orderlens.storage.files import qualified_uri, write_bytes
from orderlens.storage.scratch import create_session_dir

# Target size of a batch of texts, chosen to bound worker memory and make good use of the CPU cache.
BATCH_BYTES = 2**20

_ARCHIVE = "orderlens.zip"
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_SIZE = "8m"

Columns = Sequence[Iterable]


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors once, and cap the Arrow batch size unless the session already sets it."""
    spark.conf.set(_TRANSFER_SETTING, spark.conf.get(_TRANSFER_SETTING, _TRANSFER_SIZE))
    if any(path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles):
        return
    package_dir = Path(orderlens.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    path = f"{create_session_dir(spark, 'code')}/{_ARCHIVE}"
    write_bytes(spark, path, [zip_buffer.getvalue()])
    spark.sparkContext.addPyFile(qualified_uri(spark, path))


@contextmanager
def returning_memory() -> Iterator[None]:
    """Make Arrow share the system allocator with NumPy, and release unused memory to the OS on exit.

    Workers are reused across tasks, and allocators retain freed memory. Without an explicit release, each allocator
    would hold its peak allocation for the rest of the application.
    """
    original_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()
        system_pool.release_unused()


def slices_by_size(sizes: pa.Array, target_size: int) -> Iterator[slice]:
    """Return non-empty slices, split wherever the cumulative item size crosses a multiple of `target_size`."""
    boundaries = (
        np.flatnonzero(
            np.diff(np.cumsum(sizes.to_numpy(), dtype=np.int64) // target_size)
        )
        + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries, len(sizes)])
        if start < end
    )


def map_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `batch_fn` to each non-empty batch. It must return the columns of `schema`, or no columns to emit no rows.

    Rows are sized by the `n_bytes` column if present, and by the byte length of `text` otherwise.
    """
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = (
            batch["n_bytes"]
            if "n_bytes" in batch.schema.names
            else pc.binary_length(batch["text"])
        )
        for span in slices_by_size(sizes, batch_bytes):
            if columns := list(batch_fn(batch[span])):
                yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with returning_memory():
            for batch in batches:
                yield from process_batch(batch)

    return df.mapInArrow(process_partition, schema)


def rows_to_columns(rows: Iterable[Sequence]) -> Columns:
    """Transpose rows into the columns that `map_batches` expects from a batch function."""
    return list(zip(*rows))


def to_text_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets, from 0 to the total length."""
    binary_texts = texts.cast(pa.large_binary())
    _, offsets, data = binary_texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary_texts.offset : binary_texts.offset + len(binary_texts) + 1
    ]
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]
