"""Benchmark decontamination: find documents that contain an exact or near copy of an evaluation item.

A sliding window of roughly an item's length moves over each document one word at a time. Its SimHash over word bigrams
is looked up in a Hamming index of item fingerprints. Passages around each hit are compared with the item by weighted
Jaccard similarity of five-word shingles, so a match may be shorter or longer than its item. Shingles shared by many
items, such as boilerplate instructions, are down-weighted.

Window widths are quantized to steps of about 25%, so the cost grows only logarithmically with the range of item
lengths. Each item is indexed by windows of the nearest width, with and without the words it shares with other items.
It is also indexed by narrower windows, chosen so that every span with enough of the item's weight contains one. An
exact copy of such a span is therefore always found, and an edited copy is found if one of those windows stays within
the Hamming radius.

The benchmark is split into blocks of bounded size. The documents are scanned once per block, without a shuffle.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    ln,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    size,
    sort_array,
    spark_partition_id,
    struct,
)

from orderlens.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    document_id,
    select_with_key,
    sanitize_text,
    left_join_by_key,
    anti_join_by_key,
)
from orderlens.llm.simhash import HammingIndex, compute_window_fingerprints
from orderlens.llm.words import (
    SHINGLE_WORDS,
    Words,
    hash_shingles,
    sorted_distinct,
    find_true_runs,
)
from orderlens.llm.workers import Columns, rows_to_columns, map_batches
from orderlens.operators.joins import lookup_join, union_by_name
from orderlens.operators.ranking import with_running_sums
from orderlens.storage.scratch import checkpoint

THRESHOLD = 0.8
HAMMING_RADIUS = 11

# Size of each benchmark block sent to the tasks, counting both the text and each item's index entries.
BLOCK_BYTES = 2**22
_INDEX_BYTES_PER_ITEM = 400

# Relative tolerance for weight sums, so that rounding errors do not exclude a passage exactly at the threshold.
_EPSILON = 1e-9

_FEATURE_WORDS = 2
_LEAK_SCHEMA = f"{KEY_SCHEMA}, doc_id long, item_id long, first_word long, end_word long, similarity double"


def _quantize_window_width(n_words: int) -> int:
    """Return the largest quantized width, in bigrams, that fits in `n_words`. Widths are odd to avoid SimHash ties."""
    width = 3
    while (
        next_width := max(width + 2, width * 5 // 4 | 1)
    ) <= n_words - _FEATURE_WORDS + 1:
        width = next_width
    return width


def _find_heavy_spans(
    weights: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and earliest end, in words, of spans with at least a `threshold` fraction of the weight."""
    prefix_sums = np.cumulative_sum(weights, include_initial=True)
    ends = np.searchsorted(
        prefix_sums, prefix_sums[:-1] + threshold * prefix_sums[-1] * (1 - _EPSILON)
    )
    starts = np.flatnonzero(ends < len(prefix_sums))
    return starts, ends[starts] + SHINGLE_WORDS - 1


def _min_passage_words(weights: np.ndarray, threshold: float) -> int:
    """Return the minimum length of a matching passage, assuming it contains only the highest-weighted shingles."""
    starts, ends = _find_heavy_spans(np.sort(weights), threshold)
    return int((ends - starts).min())


def _evenly_spaced_windows(start: int, end: int, width: int) -> set[tuple[int, int]]:
    """Return (width, offset) for the first, middle and last window in a span of words."""
    n_windows = end - start - width - _FEATURE_WORDS + 2
    return {(width, start + step) for step in (0, n_windows // 2, n_windows - 1)}


def _select_span_windows(weights: np.ndarray, threshold: float) -> set[tuple[int, int]]:
    """Select (width, offset) windows so that every span that reaches the weight threshold contains one.

    Three windows are spaced evenly over the shortest spans. Any span still without one adds its highest-weighted
    window, so that a shared instruction alone does not match every item.
    """
    starts, ends = _find_heavy_spans(weights, threshold)
    n_words = (ends - starts).min()
    shortest = np.flatnonzero(ends - starts == n_words)
    width = _quantize_window_width(n_words)
    window_words = width + _FEATURE_WORDS - 1
    word_weights = np.convolve(weights, np.ones(SHINGLE_WORDS))
    prefix_sums = np.cumulative_sum(word_weights, include_initial=True)
    window_weights = (prefix_sums[window_words:] - prefix_sums[:-window_words]).astype(
        np.float32
    )
    selected = np.zeros(len(window_weights), bool)
    selected[
        [
            offset
            for _, offset in _evenly_spaced_windows(
                starts[shortest[0]], ends[shortest[-1]], width
            )
        ]
    ] = True
    for first, last in zip(starts.tolist(), (ends - window_words).tolist()):
        if not selected[first : last + 1].any():
            selected[last - window_weights[first : last + 1][::-1].argmax()] = True
    return {(width, offset) for offset in np.flatnonzero(selected).tolist()}


def _fingerprints(
    words: np.ndarray, windows: set[tuple[int, int]]
) -> Iterator[tuple[int, int, np.uint64]]:
    """Yield (width, offset, fingerprint) for each window."""
    widths = sorted({width for width, _ in windows})
    by_width = dict(
        zip(
            widths,
            compute_window_fingerprints(hash_shingles(words, _FEATURE_WORDS), widths),
        )
    )
    return (
        (width, offset, by_width[width][offset]) for width, offset in sorted(windows)
    )


class _BenchmarkItem(NamedTuple):
    """A benchmark item's word hashes and shingle weights. Only weights below the default of 1 are stored."""

    item_id: int | None
    words: np.ndarray
    weights: dict[int, float]

    def shingle_weights(self) -> np.ndarray:
        shingles = hash_shingles(self.words, SHINGLE_WORDS).view(np.int64).tolist()
        return np.array([self.weights.get(shingle, 1.0) for shingle in shingles])

    def windows(self, threshold: float) -> Iterator[tuple[int, int, np.uint64]]:
        """Yield (width, word offset, fingerprint) for each window used to index the item."""
        weights = self.shingle_weights()
        n_words = len(self.words)
        full_windows = _evenly_spaced_windows(
            0, n_words, _quantize_window_width(n_words)
        )
        yield from _fingerprints(
            self.words, full_windows | _select_span_windows(weights, threshold)
        )

        # Also index without shared words: a quote that omits an instruction mid-item is not a contiguous span.
        unshared = np.flatnonzero(np.convolve(weights < 1, np.ones(SHINGLE_WORDS)) == 0)
        if self.weights and len(unshared) >= _min_passage_words(weights, threshold):
            unshared_windows = _evenly_spaced_windows(
                0, len(unshared), _quantize_window_width(len(unshared))
            )
            for width, offset, fingerprint in _fingerprints(
                self.words[unshared], unshared_windows
            ):
                yield width, int(unshared[offset]), fingerprint

    def similarity(self, passage: np.ndarray) -> float:
        item_counts, passage_counts = (
            Counter(hash_shingles(words, SHINGLE_WORDS).view(np.int64).tolist())
            for words in (self.words, passage)
        )
        intersection, union = (
            sum(
                self.weights.get(shingle, 1.0) * count
                for shingle, count in counts.items()
            )
            for counts in (item_counts & passage_counts, item_counts | passage_counts)
        )
        return intersection / union

    def passages(
        self, text: np.ndarray, item_start: int, threshold: float
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate word spans of `text` for a match estimated to begin at `item_start`.

        The first span has the item's length. The rest extend from one nearby run of matching shingles to another.
        """
        n_words = len(self.words)
        yield max(item_start, 0), min(item_start + n_words, len(text))
        margin = math.ceil(n_words / threshold) - n_words
        search_start = max(item_start - margin, 0)
        nearby_shingles = hash_shingles(
            text[search_start : item_start + n_words + margin], SHINGLE_WORDS
        )
        starts, ends = find_true_runs(
            np.isin(nearby_shingles, hash_shingles(self.words, SHINGLE_WORDS))
        )
        spans = product(starts + search_start, ends + search_start + SHINGLE_WORDS - 1)
        min_words = _min_passage_words(self.shingle_weights(), threshold)
        yield from ((start, end) for start, end in spans if end - start >= min_words)


class _BenchmarkSearcher:
    """Searches documents for the items in one benchmark block. The index is built lazily on the executors."""

    def __init__(self, block: pa.Table, threshold: float, radius: int) -> None:
        words = Words.of(block["text"].combine_chunks())
        hashes = words.hashes()
        item_rows = zip(
            block["item_id"].to_pylist(), words.ranges(), block["weights"].to_pylist()
        )
        self._items = [
            _BenchmarkItem(item_id, hashes[start:end], dict(weights or ()))
            for item_id, (start, end), weights in item_rows
        ]
        self._threshold, self._radius = threshold, radius

    @cached_property
    def _indexes(self) -> dict[int, tuple[HammingIndex, list[tuple[int, int]]]]:
        """Map each width to a Hamming index of its windows and each window's (item index, offset)."""
        fingerprints = defaultdict(list)
        locations = defaultdict(list)
        for item_idx, item in enumerate(self._items):
            for width, offset, fingerprint in item.windows(self._threshold):
                fingerprints[width].append(fingerprint)
                locations[width].append((item_idx, offset))
        return {
            width: (
                HammingIndex(np.array(fingerprints[width]), self._radius),
                locations[width],
            )
            for width in locations
        }

    def _candidates(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, estimated start word of the item) for each index hit."""
        all_windows = compute_window_fingerprints(
            hash_shingles(hashes, _FEATURE_WORDS), list(self._indexes)
        )
        for (width, (index, locations)), windows in zip(
            self._indexes.items(), all_windows
        ):
            for position, entry in index.search(windows):
                text_idx, (item_idx, offset) = words.text_of(position), locations[entry]
                if position + width < words.bounds[text_idx + 1]:
                    yield text_idx, item_idx, position - offset

    def __call__(self, batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        hashes, best_matches = words.hashes(), {}
        texts = [hashes[start:end] for start, end in words.ranges()]
        passages = {
            (text_idx, item_idx, *span)
            for text_idx, item_idx, start in set(self._candidates(words, hashes))
            for span in self._items[item_idx].passages(
                texts[text_idx], start - words.bounds[text_idx], self._threshold
            )
        }
        for text_idx, item_idx, first, end in sorted(passages, reverse=True):
            similarity = self._items[item_idx].similarity(texts[text_idx][first:end])
            if (
                similarity
                >= best_matches.get((text_idx, item_idx), [self._threshold])[-1]
            ):
                best_matches[text_idx, item_idx] = (
                    self._items[item_idx].item_id,
                    first,
                    end,
                    similarity,
                )
        matched_docs = batch.drop_columns("text").take(
            pa.array([text_idx for text_idx, _ in best_matches], pa.int64())
        )
        return (
            [*matched_docs.columns, *rows_to_columns(best_matches.values())]
            if best_matches
            else []
        )


def _shingle_items(batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"])
    hashes = words.hashes()
    shingles = [
        sorted_distinct(hash_shingles(hashes[start:end], SHINGLE_WORDS)).view(np.int64)
        for start, end in words.ranges()
    ]
    return batch["item_id"], batch["text"], shingles


def _build_weighted_items(benchmark: DataFrame, block_bytes: int) -> DataFrame:
    """Return `item_id`, `text`, shared-shingle `weights` and `block` for each distinct text that has a shingle."""
    texts = benchmark.groupBy(sanitize_text()).agg(
        F.min(col("item_id").cast("long")).alias("item_id")
    )
    shingled = map_batches(
        texts, _shingle_items, "item_id long, text string, shingles array<long>"
    )
    id_columns = {"item": monotonically_increasing_id(), "part": spark_partition_id()}
    items = checkpoint(shingled.filter(size("shingles") > 0).withColumns(id_columns))

    item_shingles = items.select("item", explode("shingles").alias("shingle"))
    shared_shingles = item_shingles.groupBy("shingle").count().filter(col("count") > 1)
    weights = map_from_entries(
        collect_list(struct("shingle", 1 / (1 + ln("count"))))
    ).alias("weights")
    item_weights = (
        lookup_join(item_shingles, shared_shingles, "shingle", "inner")
        .groupBy("item")
        .agg(weights)
    )

    sized_items = items.withColumn("size", octet_length("text") + _INDEX_BYTES_PER_ITEM)
    block = floor((col("size_through") - col("size")) / block_bytes).alias("block")
    weighted_items = with_running_sums(sized_items, ["size"], ["item"], "part").join(
        item_weights, "item", "left"
    )
    return checkpoint(weighted_items.select("item_id", "text", "weights", block))


def _find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float,
    radius: int,
    block_bytes: int,
) -> DataFrame:
    items = _build_weighted_items(benchmark, block_bytes)
    texts = select_with_key(docs, document_id(), sanitize_text())
    block_leaks = [docs.sparkSession.createDataFrame([], _LEAK_SCHEMA).limit(0)]
    for (block,) in items.select("block").distinct().collect():
        searcher = _BenchmarkSearcher(
            items.filter(col("block") == block).toArrow(), threshold, radius
        )
        block_leaks.append(checkpoint(map_batches(texts, searcher, _LEAK_SCHEMA)))
    return union_by_name(block_leaks)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    radius: int = HAMMING_RADIUS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and `leaks` for every input row. Other input columns are ignored.

    Each leak is the best-matching passage for one item (the earliest on a tie), with its `similarity`, `item_id`,
    `first_word` (zero-based) and `end_word` (exclusive). Leaks are sorted by descending similarity. Matching ignores
    case, punctuation and whitespace. Items are deduplicated by text, keeping the smallest id, which may be null.

    Texts and items that are null, empty or shorter than five words never match. Each row is evaluated on its own full
    text, even if its id is null or duplicated. An empty benchmark flags no rows.
    """
    leaks = sort_array(
        collect_set(struct("similarity", "item_id", "first_word", "end_word")),
        asc=False,
    )
    doc_leaks = (
        _find_leaks(docs, benchmark, threshold, radius, block_bytes)
        .groupBy(*KEY_COLUMNS)
        .agg(leaks.alias("leaks"))
    )
    return left_join_by_key(select_with_key(docs, document_id()), doc_leaks).select(
        "doc_id",
        col("leaks").isNotNull().alias("contaminated"),
        coalesce("leaks", array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    radius: int = HAMMING_RADIUS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving all columns."""
    return anti_join_by_key(
        docs, _find_leaks(docs, benchmark, threshold, radius, block_bytes)
    )
