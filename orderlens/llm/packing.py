"""Pack documents into fixed-size training sequences, splitting only those that exceed the sequence length.

Planning uses only the piece lengths. They are hash-partitioned into shards of a few thousand, and each shard is
packed by bin completion. The least-filled sequences of each shard are then unpacked and resharded, so that pieces
from other shards can fill their unused capacity. Each round carries over at most a quarter of its pieces.
"""

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderlens.llm.bin_completion import pack_bins
from orderlens.llm.corpus import document_id, row_as_struct, sanitize_text
from orderlens.llm.tokenizing import ENCODING_BATCH_BYTES, Vocabulary
from orderlens.llm.workers import Columns, map_batches, prepare_workers
from orderlens.operators.joins import union_by_name
from orderlens.operators.skew import get_shuffle_partitions
from orderlens.storage.scratch import Workspace, checkpoint, checkpoint_as_table

SEQUENCE_TOKENS = 2048
SHARD_PIECES = 4096

# Search budget per shard, in bin completions tried. Once it is exhausted, the best packing found so far is used.
MAX_COMPLETIONS_PER_SHARD = 10_000

_REPACK_FRACTION = 0.25
_ID_BYTES = 4
_PLAN_SCHEMA = pa.schema(
    {
        "item": pa.int64(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "final": pa.bool_(),
    }
)


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, and split the result into pieces every `capacity` tokens.

    Each piece has a `doc_id`, a zero-based `piece` index, its `start` token offset in the document, its `length`, and
    `token_ids` as little-endian unsigned 32-bit integers. Null or empty text produces only `end_id`. Rows are split
    independently, even if their ids are null or duplicated. Other columns are ignored.
    """

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        ids, offsets = vocabulary.encode(batch["text"], end_id)
        n_pieces = -(-np.diff(offsets) // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
        piece_indices = (
            np.arange(len(doc_indices)) - (np.cumsum(n_pieces) - n_pieces)[doc_indices]
        )
        piece_offsets = np.append(
            offsets[doc_indices] + piece_indices * capacity, len(ids)
        )
        buffers = [
            None,
            pa.py_buffer(piece_offsets * _ID_BYTES),
            pa.py_buffer(ids.astype("<u4")),
        ]
        token_ids = pa.Array.from_buffers(
            pa.large_binary(), len(piece_indices), buffers
        )
        return (
            batch["doc_id"].take(doc_indices),
            piece_indices,
            piece_indices * capacity,
            np.diff(piece_offsets),
            token_ids,
        )

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_batches(
        docs.select(document_id(), sanitize_text()),
        tokenize_and_split,
        schema,
        ENCODING_BATCH_BYTES,
    )


def _pack_shards(
    items: DataFrame, n_shards: int, capacity: int, max_fillings: int
) -> DataFrame:
    """Assign each `item` a sequence, an offset and a `final` flag. A sequence takes the id of its first item."""

    def pack_shard(shard: pa.Table) -> pa.Table:
        lengths = shard["length"].to_pylist()
        items_by_length = defaultdict(list)
        for item, length in sorted(zip(shard["item"].to_pylist(), lengths)):
            items_by_length[length].append(item)
        repack_budget = len(shard) * _REPACK_FRACTION if n_shards > 1 else 0
        rows = []
        for sequence in sorted(pack_bins(lengths, capacity, max_fillings), key=sum):
            is_final = sum(sequence) == capacity or len(sequence) > repack_budget
            repack_budget -= 0 if is_final else len(sequence)
            sequence_id = items_by_length[sequence[0]][-1]
            offset = 0
            for length in sequence:
                rows.append(
                    (
                        items_by_length[length].pop(),
                        length,
                        sequence_id,
                        offset,
                        is_final,
                    )
                )
                offset += length
        return pa.table(list(zip(*rows)), schema=_PLAN_SCHEMA)

    prepare_workers(items.sparkSession)
    # The rows are small but expensive to process, so set the partition count explicitly instead of by data size.
    sharded = items.withColumn(
        "shard", pmod(xxhash64("item", lit(n_shards)), lit(n_shards))
    )
    repartitioned = sharded.repartition(
        min(n_shards, get_shuffle_partitions(items.sparkSession)), "shard"
    )
    return repartitioned.groupBy("shard").applyInArrow(
        pack_shard, from_arrow_schema(_PLAN_SCHEMA)
    )


def _build_packing_plan(
    items: DataFrame, capacity: int, shard_pieces: int, max_fillings: int
) -> DataFrame:
    """Return the `sequence_id` and `offset` assigned to each `item`."""
    with Workspace(items.sparkSession, "packing") as workspace:
        round_plans = []
        for round_index in count():
            n_shards = max(-(-items.count() // shard_pieces), 1)
            round_plans.append(
                workspace.save(
                    _pack_shards(items, n_shards, capacity, max_fillings),
                    f"plan-{round_index}",
                )
            )
            if n_shards == 1:
                return checkpoint(
                    union_by_name(round_plans)
                    .where("final")
                    .select("item", "sequence_id", "offset")
                )
            items = round_plans[-1].where(~col("final")).select("item", "length")


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = SHARD_PIECES,
    max_fillings: int = MAX_COMPLETIONS_PER_SHARD,
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` in that sequence, replacing any columns with those names.

    Every row, including duplicates, is assigned exactly once, and the rows of a sequence are contiguous from offset
    0. Both columns are null if `length` is null or not between 1 and `capacity`. Empty input returns no rows.
    """
    length = col("length")
    items = checkpoint_as_table(
        pieces.select(
            monotonically_increasing_id().alias("item"),
            length.cast("long"),
            row_as_struct(),
        )
    )
    plan = _build_packing_plan(
        items.where(length.between(1, capacity - 1)).drop("row"),
        capacity,
        shard_pieces,
        max_fillings,
    )
    is_full = length.eqNullSafe(capacity)
    full_pieces = items.where(is_full).withColumns(
        {"sequence_id": col("item"), "offset": lit(0).cast("long")}
    )
    packed_pieces = (
        items.where(~is_full).join(plan, "item", "left").unionByName(full_pieces)
    )
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in pieces.drop("sequence_id", "offset").columns
    )
    return packed_pieces.select(*passthrough_cols, "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its pieces' concatenated `token_ids` and their `doc_ids` and `offsets`."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
        "pieces"
    )
    return (
        packed_pieces.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
