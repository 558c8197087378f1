"""Two-pass exact deduplication using only DataFrame functions.

The first pass builds a Bloom filter of text hashes that may be duplicated. The second pass shuffles only the candidate
rows and groups them by their full SHA-256; all other rows skip the shuffle. The filter has no false negatives, and
false positives become singleton groups, so the result is exact for any filter size.

Text comparison is case-insensitive for ASCII letters only. Null text is treated as an empty string.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    translate,
    when,
    xxhash64,
)

from orderlens.llm.corpus import document_id, row_as_struct
from orderlens.operators.bloom import MAX_WORDS, BloomFilter
from orderlens.operators.skew import skew_join
from orderlens.storage.scratch import checkpoint


def _text_sha256() -> Column:
    text = coalesce("text", lit(""))
    # `lower` is much faster than `translate`, but is only equivalent for ASCII text.
    normalized = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return sha2(normalized, 256).alias("text_sha256")


def split_duplicate_candidates(
    df: DataFrame, max_filter_words: int = MAX_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose `text_sha256` may be duplicated and those known to be unique."""
    key = xxhash64("text_sha256")
    return BloomFilter.of_repeats(df, key, max_filter_words).split(df, key)


def find_exact_duplicate_groups(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row. Other columns are ignored.

    Each duplicate group keeps its largest id, with null ids ranked last. Repeated rows all count towards `group_size`
    and are all marked as kept if their id equals `keep_id`. Empty input returns no rows.
    """
    candidates, unique_docs = split_duplicate_candidates(
        checkpoint(docs.select(document_id(), _text_sha256())), max_filter_words
    )
    groups = candidates.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons = unique_docs.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    all_docs = skew_join(candidates, groups, "text_sha256").unionByName(singletons)
    return all_docs.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Deduplicate by text, keeping the full row with the largest id. Ties are broken arbitrarily."""
    candidates, unique_docs = split_duplicate_candidates(
        docs.select(row_as_struct(), _text_sha256()), max_filter_words
    )
    # Spark also applies the window group limit before the shuffle, so a large group shuffles only one row per task.
    row_number = F.row_number().over(
        Window.partitionBy("text_sha256").orderBy(desc("row.doc_id"))
    )
    deduplicated = candidates.withColumn("place", row_number).filter(col("place") == 1)
    return deduplicated.select("row.*").union(unique_docs.select("row.*"))
