"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory, from which it may read the
`labels` or `benchmark` table. Every stage except the last preserves its input columns, regardless of their names. See
each operator's docstring for how it handles null or empty text, null ids, duplicate rows and empty tables.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from orderlens.llm.corpus import read_table
from orderlens.llm.decontamination import drop_contaminated
from orderlens.llm.jaccard_join import drop_near_duplicates
from orderlens.llm.line_dedup import drop_repeated_lines
from orderlens.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from orderlens.llm.queries import SEQUENCE_END_ID, fit_corpus_lexicon
from orderlens.llm.tokenizing import Vocabulary
from orderlens.llm.toxicity import drop_toxic
from orderlens.session import create_session
from orderlens.storage.scratch import Workspace, save_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, keeping null and empty texts. Falls back to the seed lexicon if there are no labels."""
    return drop_toxic(docs, fit_corpus_lexicon(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, drop documents with no lines left, and recompute `n_chars`.

    Null and empty texts pass through unchanged. Identical rows are not deduplicated against each other.
    """
    deduped_df = drop_repeated_lines(docs)
    return deduped_df.withColumn("n_chars", length("text").cast("long")).select(
        *(f"`{name}`" for name in docs.columns)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into pieces and assign each a position in a sequence. Null or empty text yields one token."""
    pieces_df = tokenize_into_pieces(docs, Vocabulary.load(), SEQUENCE_END_ID)
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("token_ids")))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is checkpointed to shared storage as Parquet and deleted once the next stage's output is
    written, so losing an executor recomputes at most one stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_workspace = None
    for name, stage in STAGES:
        workspace = Workspace(spark, "corpus")
        docs = workspace.save(stage(spark, docs, sf_dir), name)
        if previous_workspace:
            previous_workspace.discard()
        previous_workspace = workspace
    return docs


def main() -> None:
    """Turn a folder's documents into packed training sequences."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="gets one Parquet row per sequence")
    args = parser.parse_args()
    save_table(
        assemble_sequences(run(create_session("corpus-pipeline"), args.data_dir)),
        args.output_dir,
    )


if __name__ == "__main__":
    main()
