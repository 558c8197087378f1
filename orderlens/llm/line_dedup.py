"""Line-level deduplication that keeps the first occurrence of each run of lines, using only DataFrame functions.

Documents are encoded as sequences of line ids, and their suffixes are sorted by prefix doubling. Suffixes that start
with the same run of lines form an interval in which the longest common prefix (LCP) is at least the run's length.
The earliest suffix in the interval is the first occurrence, and the others are duplicates.

Two optimizations reduce the work without changing the result. A unique line cannot be part of a repeat, so it only
terminates a sequence. A maximal repeat is the union of its minimal qualifying runs, so doubling stops at the longest
such run regardless of document length, and overlapping duplicates are merged into maximal spans at the end.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    flatten,
    greatest,
    lead,
    least,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    struct,
    unhex,
    when,
    zip_with,
)

from orderlens.llm.corpus import (
    KEY_COLUMNS,
    covered,
    document_id,
    select_with_key,
    merge_spans,
    row_as_struct,
    left_join_by_key,
)
from orderlens.llm.suffix_array import SuffixArray, with_preceding_max
from orderlens.operators.joins import lookup_join
from orderlens.storage.scratch import Workspace, checkpoint

# By default, a run of any length qualifies as long as it contains a non-blank line.
MIN_RUN_CHARS = 0
MIN_RUN_LINES = 1


def _split_lines(text_col: str) -> Column:
    return when(col(text_col) != "", split(text_col, "\n")).otherwise(array())


def _find_repeated_lines(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the document key, `position`, `chars` and `has_text` of each repeated line, with its line id as `rank`."""
    exploded = select_with_key(docs, "text").select(
        *KEY_COLUMNS, posexplode(_split_lines("text")).alias("position", "line")
    )
    n_chars = length("line") + 1
    has_text = col("line").rlike(r"(?U)\S")
    line_hash = unhex(md5("line"))
    line_stats = exploded.select(
        *KEY_COLUMNS,
        "position",
        n_chars.alias("chars"),
        has_text.alias("has_text"),
        line_hash.alias("md5")
    )
    lines = workspace.save(line_stats, "lines")
    repeated_hashes = lines.groupBy("md5").count().filter(col("count") > 1)
    line_ids = workspace.save(
        repeated_hashes.select("md5", monotonically_increasing_id().alias("rank")),
        "line-ids",
    )
    return lines.join(line_ids, "md5").drop("md5").distinct()


def _with_run_lengths(lines: DataFrame, min_chars: int, min_lines: int) -> DataFrame:
    """Add the number of lines `remaining` before the next unique line, and the minimal run lengths at each position.

    A run is minimal if it would no longer qualify without its last or its first line. Minimal run lengths range from
    `shortest` to `longest`. Both are null where no run qualifies.
    """
    doc_window = Window.partitionBy(*KEY_COLUMNS).orderBy("position")
    segment_window = Window.partitionBy(*KEY_COLUMNS, "stretch")
    min_chars_window = segment_window.orderBy("first_char").rangeBetween(
        0, max(min_chars, 1) - 1
    )
    next_non_blank = F.min(when(col("has_text"), col("position"))).over(
        segment_window.orderBy(desc("position"))
    )
    meets_min_length = (F.sum("chars").over(min_chars_window) >= min_chars) & (
        col("remaining") >= min_lines
    )
    shortest = greatest(
        count("*").over(min_chars_window), lit(min_lines), "through_text"
    )
    next_shortest = lead("shortest").over(segment_window.orderBy("first_char"))
    longest = greatest("shortest", least("remaining", next_shortest))
    return (
        lines.withColumn("stretch", col("position") - row_number().over(doc_window))
        .withColumn("first_char", F.sum("chars").over(doc_window) - col("chars"))
        .withColumn(
            "remaining", F.max("position").over(segment_window) - col("position") + 1
        )
        .withColumn("through_text", next_non_blank - col("position") + 1)
        .withColumn(
            "shortest",
            when(meets_min_length & col("through_text").isNotNull(), shortest),
        )
        .withColumn("longest", when(col("shortest").isNotNull(), longest))
        .select(*KEY_COLUMNS, "position", "rank", "remaining", "shortest", "longest")
    )


def _compute_lcp_intervals(ranks: DataFrame) -> DataFrame:
    """Return one row per rank and candidate `depth`, with the first rank of its LCP interval as `interval`."""
    runs = ranks.select(
        "rank",
        "earliest",
        "lcp",
        explode(sequence("shortest", "longest")).alias("depth"),
    )
    interval_start = when(col("lcp") < col("depth"), col("rank"))
    interval = coalesce(interval_start, "last_opening").alias("interval")
    return with_preceding_max(runs, interval_start, "last_opening", "depth").select(
        "rank", "earliest", "depth", interval
    )


def _find_duplicate_spans(docs: DataFrame, min_chars: int, min_lines: int) -> DataFrame:
    """Return the key of each document that contains duplicate runs, with their line ranges as maximal `spans`."""
    with Workspace(docs.sparkSession, "line-dedup") as workspace:
        lines = workspace.save(
            _with_run_lengths(
                _find_repeated_lines(docs, workspace), min_chars, min_lines
            ),
            "symbols",
        )
        (max_depth,) = lines.agg(F.max("longest")).first()
        suffix_array = SuffixArray.build(lines, KEY_COLUMNS, max_depth or 0, workspace)

        location = struct(*KEY_COLUMNS, "position")
        ranks = suffix_array.suffixes.groupBy("rank", "shortest", "longest").agg(
            F.min(location).alias("earliest")
        )
        ranks = workspace.save(
            suffix_array.with_common_prefix(workspace.save(ranks, "ranks")),
            "common-prefixes",
        )
        runs = workspace.save(_compute_lcp_intervals(ranks), "intervals")
        originals = runs.groupBy("depth", "interval").agg(
            F.min("earliest").alias("original")
        )
        runs_with_original = lookup_join(runs, originals, ["depth", "interval"]).select(
            "rank", "depth", "original"
        )

        duplicates = suffix_array.suffixes.join(runs_with_original, "rank").filter(
            location != col("original")
        )
        end = (col("position") + col("depth")).cast("int").alias("end")
        return checkpoint(
            merge_spans(
                duplicates.select(*KEY_COLUMNS, col("position").alias("start"), end)
            )
        )


def _delete_spans(docs_with_spans: DataFrame, text_col: str) -> DataFrame:
    """Add `n_lines`, `n_removed` and `kept_text`, which is the text without the lines in `spans`."""
    starts = concat(array(lit(0)), col("spans.end"))
    ends = concat(col("spans.start"), array(size("lines")))
    retained_lines = flatten(
        zip_with(
            starts, ends, lambda start, end: F.slice("lines", start + 1, end - start)
        )
    )
    return docs_with_spans.withColumns(
        {"lines": _split_lines(text_col), "spans": coalesce("spans", array())}
    ).withColumns(
        {
            "kept_text": when(
                size("spans") > 0, array_join(retained_lines, "\n")
            ).otherwise(col(text_col)),
            "n_lines": size("lines").cast("long"),
            "n_removed": covered("spans"),
        }
    )


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_RUN_CHARS, min_lines: int = MIN_RUN_LINES
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, original `n_lines`, `n_removed` and removed `spans`.

    A line is removed if it belongs to a run that contains a non-blank line and also starts earlier, either in a
    document with a smaller id or in the same document. The first occurrence of every line is therefore kept, as are
    blank lines between first occurrences. Runs shorter than `min_lines` lines or `min_chars` characters (including
    line breaks) are also kept. Lines are split on line feeds and must match exactly. Each span has a zero-based
    `start` line and an exclusive `end`.

    Null or empty text has no lines and is returned unchanged. Null ids sort last, and texts that share an id are
    ordered by hash. Rows with the same id and text are treated as one document, and each receives its result. Other
    columns are ignored. Empty input returns no rows.
    """
    docs_with_spans = left_join_by_key(
        select_with_key(docs, document_id(), "text"),
        _find_duplicate_spans(docs, min_chars, min_lines),
    )
    return _delete_spans(docs_with_spans, "text").select(
        "doc_id", col("kept_text").alias("text"), "n_lines", "n_removed", "spans"
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_RUN_CHARS, min_lines: int = MIN_RUN_LINES
) -> DataFrame:
    """Deduplicate `text` as in `dedup_lines`, preserving all columns and dropping rows whose lines are all removed."""
    docs_with_spans = left_join_by_key(
        select_with_key(docs, row_as_struct()),
        _find_duplicate_spans(docs, min_chars, min_lines),
    )
    deduplicated = _delete_spans(docs_with_spans, "row.text").filter(
        (col("n_removed") < col("n_lines")) | (col("n_removed") == 0)
    )
    return deduplicated.select(
        col("row").withField("text", col("kept_text")).alias("row")
    ).select("row.*")
