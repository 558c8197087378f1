"""Read and write a tokenized corpus as ORC files sorted by ascending `doc_id`.

Each row holds a document's token ids as an integer array, which ORC stores with integer run-length encoding. Files
consist of stripes that are read in parallel. Each stripe has a row index with min/max statistics and a Bloom filter
on `doc_id` for every thousand rows, so lookups skip files, stripes and row groups that lack the requested ids.
"""

import zlib
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    xxhash64,
)

from orderlens.errors import SourceError
from orderlens.llm.corpus import document_id, sanitize_text
from orderlens.llm.tokenizing import ENCODING_BATCH_BYTES, Vocabulary
from orderlens.llm.workers import Columns, map_batches
from orderlens.operators.ranking import with_running_sums
from orderlens.storage.files import is_complete
from orderlens.storage.scratch import checkpoint

STRIPE_BYTES = 16 * 2**20
ROWS_PER_INDEX_ENTRY = 1000

# `shard` is the file index, and `position` increases monotonically across rows.
_SCHEMA = "doc_id long, token_ids array<int>, shard int, position long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the rows to `folder`, which must not already exist.

    Null or empty text produces only `end_id`. Null ids sort last, rows that share an id are ordered by text hash,
    and duplicate rows are preserved. Other columns are ignored. Empty input produces a folder with no rows.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = vocabulary.encode(batch["text"], end_id)
        return batch["doc_id"], pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids
        )

    # Sort before encoding, because range partitioning reads its input an extra time to sample the boundaries.
    # The source partition id is a tiebreaker that lets duplicate rows be split across ranges.
    texts = docs.select(
        document_id(), sanitize_text(), spark_partition_id().alias("origin")
    )
    sorted_texts = texts.orderBy(asc_nulls_last("doc_id"), xxhash64("text"), "origin")
    encoded = map_batches(
        sorted_texts,
        encode_batch,
        "doc_id long, token_ids array<int>",
        ENCODING_BATCH_BYTES,
    )
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROWS_PER_INDEX_ENTRY,
        "orc.create.index": True,
        "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    numbered = encoded.withColumns(
        {"shard": spark_partition_id(), "position": monotonically_increasing_id()}
    )
    numbered.write.options(**orc_options).orc(folder)


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `token_ids`, `shard` and `position`, optionally filtered to `doc_ids`."""
    if not is_complete(spark, folder):
        raise SourceError(f"There are no finished token files at {folder}.")
    tokenized_docs = spark.read.schema(_SCHEMA).orc(folder)
    return (
        tokenized_docs
        if doc_ids is None
        else tokenized_docs.filter(col("doc_id").isin(list(doc_ids)))
    )


def build_token_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the token files and return the location of each `doc_id` in the token stream.

    `start` is the number of tokens stored before the document, `n_tokens` is its token count including the end
    token, and `ids_crc32` is the checksum of its token ids as little-endian unsigned 32-bit integers.
    """

    def compute_checksums(batch: pa.RecordBatch) -> Columns:
        ids = batch["token_ids"].values.to_numpy().astype("<u4")
        offsets = batch["token_ids"].offsets.to_numpy()
        checksums = [
            zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())
        ]
        return (
            batch["doc_id"],
            batch["shard"],
            batch["position"],
            np.diff(offsets),
            checksums,
        )

    schema = "doc_id long, shard int, position long, n_tokens long, ids_crc32 long"
    tokenized_docs = read_token_files(spark, folder).withColumn(
        "n_bytes", 4 * size("token_ids").cast("long")
    )
    doc_stats = checkpoint(map_batches(tokenized_docs, compute_checksums, schema))
    start = (col("n_tokens_through") - col("n_tokens")).alias("start")
    return with_running_sums(doc_stats, ["n_tokens"], ["position"], "shard").select(
        "doc_id", start, "n_tokens", "ids_crc32"
    )
