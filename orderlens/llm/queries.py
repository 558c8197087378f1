"""Queries that run each operator with its production settings on the full tables in a data directory."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, get, length, sha2, size

from orderlens.llm.corpus import covered, read_table
from orderlens.llm.decontamination import flag_contaminated
from orderlens.llm.exact_dedup import find_exact_duplicate_groups
from orderlens.llm.html_examples import generate_example_pages
from orderlens.llm.html_extraction import (
    extract_main_text,
    label_blocks,
    train_block_tree,
)
from orderlens.llm.jaccard_join import find_near_duplicate_clusters
from orderlens.llm.licences import scan_licences, summarise_findings
from orderlens.llm.line_dedup import dedup_lines
from orderlens.llm.packing import tokenize_into_pieces, pack_pieces
from orderlens.llm.substring_dedup import remove_repeated_substrings
from orderlens.llm.token_files import build_token_manifest, write_token_files
from orderlens.llm.tokenizing import Vocabulary
from orderlens.llm.toxicity import THRESHOLD, Lexicon, score_toxicity
from orderlens.llm.toxicity_training import train_lexicon
from orderlens.storage.scratch import Workspace

# End-of-document token ids for packed sequences and for token files.
SEQUENCE_END_ID = 0
FILE_END_ID = 1

# DuckDB SQL equivalent of `exact_dedup`.
EXACT_DEDUP_SQL = (files(__package__) / "sql" / "exact_dedup.sql").read_text("utf-8")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    tree = train_block_tree(label_blocks(generate_example_pages(spark)))
    texts = extract_main_text(read_table(spark, data_dir, "pages"), tree)
    return texts.withColumn("n_chars", length("text").cast("long"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and closest match."""
    flagged = flag_contaminated(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    closest_match = get("leaks", 0).alias("closest")
    return flagged.select("*", closest_match).select(
        "doc_id", "contaminated", size("leaks").alias("n_items"), "closest.*"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines, keeping first occurrences, and count the lines and runs removed from each document."""
    return (
        dedup_lines(_read_documents(spark, data_dir))
        .withColumn("n_runs", size("spans").cast("long"))
        .drop("spans")
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with the checksum of its token ids and its position in a training sequence."""
    pieces = tokenize_into_pieces(
        _read_documents(spark, data_dir), Vocabulary.load(), SEQUENCE_END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's offset and checksum."""
    with Workspace(spark, "token-files") as workspace:
        write_token_files(
            _read_documents(spark, data_dir),
            workspace.path,
            Vocabulary.load(),
            FILE_END_ID,
        )
        return build_token_manifest(spark, workspace.path)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return find_near_duplicate_clusters(_read_documents(spark, data_dir))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained for that group."""
    return find_exact_duplicate_groups(_read_documents(spark, data_dir))


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def fit_corpus_lexicon(docs: DataFrame, data_dir: str) -> Lexicon:
    """Fit the toxicity lexicon to the labels in `data_dir`, holding out a fixed third for evaluation."""
    return train_lexicon(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~_is_holdout())
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = _read_documents(spark, data_dir)
    return score_toxicity(docs, fit_corpus_lexicon(docs, data_dir)).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte and span counts, and the hash of its remaining bytes."""
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        covered("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the licences it mentions."""
    return summarise_findings(scan_licences(_read_documents(spark, data_dir)))
