"""Exact substring deduplication: remove every long byte string that repeats in the corpus (Lee et al., ACL 2022).

A Burrows-Wheeler transform (BWT) of the whole corpus would be a single sequential job, so the corpus is partitioned
into many small collections, with identical windows always in the same one:

1. A window's anchor is a long substring selected by content alone, so identical windows have identical anchors.
   Consecutive windows with the same anchor form a fragment, and only fragment hashes are shuffled.
2. A fragment with a unique anchor cannot contain a repeat. The remaining fragments are deduplicated and counted.
3. Fragments that share an anchor go to the same task. It builds the BWT and longest common prefix (LCP) array of a
   batch column by column. A window is repeated if the suffixes that start with it occur at least twice in total.
4. An anchor group with too many distinct fragments is split recursively using longer anchors. The anchor eventually
   spans the whole window, so every group becomes small enough and no data is dropped.

Anchors are identified by 64-bit hashes and fragments by 96-bit hashes. Tasks write their files to the shared
directory, which must be accessible to PyArrow.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    lpad,
    overlay,
    struct,
)
from xxhash import xxh3_64_intdigest

from orderlens.llm.collection_bwt import CollectionBwt
from orderlens.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    document_id,
    lookup_documents,
    select_with_key,
    merge_spans,
    sanitize_text,
    left_join_by_key,
)
from orderlens.llm.words import mix64, find_true_runs
from orderlens.llm.workers import Columns, map_batches, to_text_buffer
from orderlens.operators.joins import lookup_join
from orderlens.storage.files import qualified_uri
from orderlens.storage.scratch import Workspace, checkpoint

WINDOW_BYTES = 400

# Anchor groups with more distinct fragments than this are split recursively.
MAX_GROUP_FRAGMENTS = 1024

# Every round scans the whole collection, so collections are sized to fit in the CPU cache.
COLLECTION_BYTES = 2**18

_WINDOWS_PER_CHUNK = 2**15
_MIN_WINDOW_BYTES = 12

# Approximate ratio of the window length to the slack (the bytes outside the anchor).
_PERIODS = 5

# In a collection, an anchor is encoded as a marker byte that never occurs in UTF-8 plus its hash in 16 hex digits.
_ANCHOR_MARK, _ANCHOR_DIGITS = b"\xfe", 16

_FRAGMENT_SCHEMA = f"{KEY_SCHEMA}, copies long, start int, size int, anchor_at int, anchor long, content long"


def _iter_anchor_runs(
    data: bytes, window: int, slack: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per chunk, the window offsets at which the anchor position changes and the new anchor positions.

    Anchors are mod-minimizers (Groot Koerkamp and Pibiri, WABI 2024). An anchor starts a whole number of periods
    before the window's minimum-hash 8-byte n-gram, so it is usually shared by all windows that can contain it.
    """
    ngrams = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    period = slack + 1
    position_mask = np.uint64(2**32 - 1)
    prev_anchor = -1
    n_candidates = (window - 7) // period * period
    for chunk_start in range(0, len(data) - window + 1, _WINDOWS_PER_CHUNK):
        positions = np.arange(
            chunk_start,
            min(chunk_start + _WINDOWS_PER_CHUNK, len(data) - window + 1)
            + n_candidates
            - 1,
        )
        # Store the position in the low 32 bits of the hash to break ties and recover the argmin.
        min_hashes = mix64(
            ngrams[chunk_start : chunk_start + len(positions)]
        ) & ~position_mask | positions.view(np.uint64)
        width = 1
        while step := min(width, n_candidates - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        min_positions = (min_hashes & position_mask).view(np.int64)
        anchors = (
            min_positions
            - (min_positions - positions[: len(min_hashes)]) // period * period
        )
        run_starts = np.flatnonzero(np.diff(anchors, prepend=prev_anchor) != 0)
        prev_anchor = anchors[-1]
        yield chunk_start + run_starts, anchors[run_starts]


def _hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    substrings = map(data.__getitem__, map(slice, memoryview(starts), memoryview(ends)))
    return np.fromiter(map(xxh3_64_intdigest, substrings), np.uint64, len(starts)).view(
        np.int64
    )


def _split_into_fragments(batch: pa.RecordBatch, window: int, slack: int) -> Columns:
    """Split each text into fragments, using anchors of `window - slack` bytes."""
    data, offsets = to_text_buffer(batch["text"])
    if len(data) < window:
        return []
    run_starts, anchors = map(
        np.concatenate, zip(*_iter_anchor_runs(data, window, slack))
    )
    starts = np.sort(np.append(run_starts, offsets[:-1]), kind="stable")
    row_indices = np.searchsorted(offsets[:-1], starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)) + window - 1, offsets[row_indices + 1]
    )
    starts, ends, row_indices = (
        column[ends - starts >= window] for column in (starts, ends, row_indices)
    )
    anchors = anchors[np.searchsorted(run_starts, starts, "right") - 1]
    return (
        *batch.select([*KEY_COLUMNS, "copies"]).take(row_indices).columns,
        starts - offsets[row_indices],
        ends - starts,
        anchors - starts,
        _hash_ranges(data, anchors, anchors + window - slack),
        _hash_ranges(data, starts, ends),
    )


def _read_fragments(batch: pa.RecordBatch) -> Columns:
    """Return the fragments listed in `wanted`, with their bytes extracted from the text."""
    data, offsets = to_text_buffer(batch["text"])
    fragments = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
    starts = (
        np.repeat(offsets[:-1], batch["wanted"].value_lengths())
        + fragments["start"].to_numpy()
    )
    substrings = [
        data[start : start + size]
        for start, size in zip(starts.tolist(), fragments["size"].to_pylist())
    ]
    return (
        *fragments.select(
            ["anchor", "content", "copies", "anchor_at", "group_size"]
        ).columns,
        substrings,
    )


def _find_repeats(batch: pa.RecordBatch, depth: int, folder: str) -> Columns:
    """Return the offset ranges in each fragment where a repeated substring of `depth` bytes starts."""
    fragments = pa.RecordBatch.from_struct_array(batch["fragments"].flatten())
    data, offsets = to_text_buffer(fragments["text"])
    bwt = CollectionBwt.build(data, offsets, depth, folder)
    suffix_starts = bwt.suffix_starts()[len(fragments) :]
    lcp = bwt.lcp[len(fragments) :]
    fragment_indices = np.repeat(np.arange(len(fragments)), np.diff(offsets))

    interval_ids = np.cumsum(lcp < depth)
    occurrences = np.bincount(
        interval_ids, fragments["copies"].to_numpy()[fragment_indices[suffix_starts]]
    )[interval_ids]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffix_starts] = (occurrences > 1) & (
        suffix_starts + depth <= offsets[fragment_indices[suffix_starts] + 1]
    )
    run_starts, run_ends = find_true_runs(is_repeated)
    base_offsets = offsets[fragment_indices[run_starts]]
    return (
        *fragments.select(KEY_COLUMNS).take(fragment_indices[run_starts]).columns,
        run_starts - base_offsets,
        run_ends - base_offsets,
    )


def _find_shared_fragments(
    strings: DataFrame, window: int, slack: int, workspace: Workspace
) -> DataFrame:
    """Return the fragments whose anchor occurs more than once."""
    with Workspace(strings.sparkSession, "fragments") as temp_workspace:
        split_batch = partial(_split_into_fragments, window=window, slack=slack)
        fragments = temp_workspace.save(
            map_batches(strings, split_batch, _FRAGMENT_SCHEMA), "all"
        )
        shared_anchors = (
            fragments.groupBy("anchor")
            .agg(F.sum("copies").alias("uses"))
            .filter(col("uses") > 1)
        )
        return workspace.save(
            lookup_join(fragments, shared_anchors, "anchor", "left_semi"),
            f"shared-{slack}",
        )


def _deduplicate_fragments(fragments: DataFrame, strings: DataFrame) -> DataFrame:
    """Return one row per distinct fragment, with its `copies` count, its `text` and its anchor's `group_size`."""
    representative = F.min(struct(*KEY_COLUMNS, "start", "size", "anchor_at")).alias(
        "example"
    )
    aggregated = fragments.groupBy("anchor", "content").agg(
        F.sum("copies").alias("copies"), representative
    )
    distinct = checkpoint(aggregated.select("anchor", "content", "copies", "example.*"))
    with_group_size = lookup_join(
        distinct,
        distinct.groupBy("anchor").agg(count("*").alias("group_size")),
        "anchor",
    )
    fragments_by_doc = checkpoint(
        with_group_size.groupBy(*KEY_COLUMNS).agg(
            collect_list(struct(*with_group_size.drop(*KEY_COLUMNS).columns)).alias(
                "wanted"
            )
        )
    )
    schema = "anchor long, content long, copies long, anchor_at int, group_size long, text binary"
    return map_batches(
        lookup_documents(fragments_by_doc, strings.select(*KEY_COLUMNS, "text")),
        _read_fragments,
        schema,
    )


def _find_repeated_windows(
    strings: DataFrame,
    window: int,
    slack: int,
    max_group_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the offset ranges [`first`, `stop`) where repeated windows start, given keyed `text` and `copies` rows."""
    fragments = _find_shared_fragments(strings, window, slack, workspace)
    distinct = workspace.save(
        _deduplicate_fragments(fragments, strings), f"distinct-{slack}"
    )
    fragment_key = struct(
        col("content").alias("doc_key"), F.hash("anchor").alias("text_key")
    )
    distinct = distinct.select("*", fragment_key.alias("key")).select(
        "key.*", *distinct.columns
    )
    is_oversized = col("group_size") > max_group_size

    # Every window in a fragment contains the anchor, so abbreviating it preserves matches without adding false ones.
    encoded_anchor = concat(
        lit(_ANCHOR_MARK), lpad(F.hex("anchor"), _ANCHOR_DIGITS, "0").cast("binary")
    )
    encoded_text = overlay("text", encoded_anchor, col("anchor_at") + 1, window - slack)
    groups = (
        distinct.filter(~is_oversized)
        .withColumn("text", encoded_text)
        .groupBy("anchor")
        .agg(
            collect_list(struct(*KEY_COLUMNS, "copies", "text")).alias("fragments"),
            F.sum(length("text")).alias("n_bytes"),
        )
    )
    depth = slack + len(_ANCHOR_MARK) + _ANCHOR_DIGITS
    find_batch_repeats = partial(
        _find_repeats,
        depth=depth,
        folder=qualified_uri(workspace.spark, f"{workspace.path}/rounds"),
    )
    repeats = map_batches(
        groups,
        find_batch_repeats,
        f"{KEY_SCHEMA}, first long, stop long",
        COLLECTION_BYTES,
    )

    oversized_groups = distinct.filter(is_oversized).select(
        *KEY_COLUMNS, "copies", "text"
    )
    if not oversized_groups.isEmpty():
        repeats = repeats.union(
            _find_repeated_windows(
                oversized_groups, window, slack // 4, max_group_size, workspace
            )
        )

    repeats_by_fragment = checkpoint(
        repeats.select(struct(*KEY_COLUMNS).alias("fragment"), "first", "stop")
    )
    matched = fragments.withColumn("fragment", fragment_key).join(
        repeats_by_fragment, "fragment"
    )
    return matched.select(
        *KEY_COLUMNS,
        *((col("start") + col(name)).alias(name) for name in ("first", "stop")),
    )


def _delete_spans(batch: pa.RecordBatch) -> Columns:
    deduplicated_texts = []
    for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
        boundaries = [
            0,
            *(offset for span in spans for offset in (span["start"], span["end"])),
            len(text),
        ]
        deduplicated_texts.append(
            b"".join(
                text[start:end]
                for start, end in zip(boundaries[0::2], boundaries[1::2])
            )
        )
    return (
        batch["doc_id"],
        pc.binary_length(batch["text"]),
        batch["spans"],
        deduplicated_texts,
    )


def remove_repeated_substrings(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    max_group_fragments: int = MAX_GROUP_FRAGMENTS,
) -> DataFrame:
    """Return each row's `doc_id`, original UTF-8 size `n_bytes`, removed `spans` and remaining bytes as `kept`.

    A byte is removed if it lies in a substring of `window_bytes` bytes that also starts elsewhere in the input, in
    the same document or another. All occurrences are removed, including the first, and matches never cross document
    boundaries. Spans are maximal, with a `start` and an exclusive `end`. A span may split a multi-byte character, so
    `kept` is binary.

    Null or empty text has zero bytes. Each row is a separate document, even if its id is null or duplicated, so
    duplicate rows count as repeats of each other. Other columns are ignored. Empty input returns no rows.
    """
    if window_bytes < _MIN_WINDOW_BYTES:
        raise ValueError(f"A window has at least {_MIN_WINDOW_BYTES} bytes.")
    texts = select_with_key(
        docs, document_id(), sanitize_text().cast("binary").alias("text")
    )
    with Workspace(docs.sparkSession, "substring-dedup") as workspace:
        strings = texts.select(
            *KEY_COLUMNS, lit(1).cast("long").alias("copies"), "text"
        )
        slack = (window_bytes - 7) // _PERIODS - 1
        windows = _find_repeated_windows(
            strings, window_bytes, slack, max_group_fragments, workspace
        )
        ranges = windows.select(
            *KEY_COLUMNS,
            col("first").alias("start"),
            (col("stop") + window_bytes - 1).alias("end"),
        )
        duplicate_spans = checkpoint(merge_spans(ranges))
    docs_with_spans = left_join_by_key(texts, duplicate_spans).select(
        "doc_id", "text", coalesce("spans", array()).alias("spans")
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_batches(docs_with_spans, _delete_spans, schema)
