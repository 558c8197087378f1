"""Extract the main text of web pages by classifying text blocks with a decision tree.

Each page is split into a flat list of blocks. The features are the word count and link density of a block and its
two neighbours (Kohlschütter, Fankhauser and Nejdl, WSDM 2010), plus signals from the enclosing markup. The tree is
trained with MLlib on a small labelled dataset and applied during the scan, so extraction needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderlens.llm.corpus import sanitize_text
from orderlens.llm.html_blocks import FEATURES, describe, extract_text_blocks
from orderlens.llm.workers import Columns, rows_to_columns, map_batches
from orderlens.storage.scratch import Workspace, checkpoint

MAX_DEPTH = 7
MIN_BLOCKS_PER_LEAF = 3


@dataclass(frozen=True)
class BlockTree:
    """A decision tree indexed by node id, with the root at 0.

    Each split is (feature index, threshold, left child, right child). Values at or below the threshold go left.
    """

    splits: dict[int, tuple[int, float, int, int]]
    content_leaves: frozenset[int]

    def is_content(self, features: Sequence[float]) -> bool:
        """Predict whether a block with these `FEATURES` belongs to the main text."""
        node = 0
        while node in self.splits:
            feature_index, threshold, left, right = self.splits[node]
            node = left if features[feature_index] <= threshold else right
        return node in self.content_leaves

    def main_text(self, html: str) -> str:
        """Return the text of the page's content blocks, joined by spaces."""
        blocks = extract_text_blocks(html)
        return " ".join(
            block.text
            for block, features in zip(blocks, describe(blocks))
            if self.is_content(features)
        )


def label_blocks(examples: DataFrame) -> DataFrame:
    """Build one training row (`FEATURES` and `is_content`) per block from pages with `html` and `main_text`."""

    def label_batch(batch: pa.RecordBatch) -> Columns:
        rows = []
        for html, main_text in zip(
            batch["text"].to_pylist(), batch["main_text"].to_pylist()
        ):
            blocks, expected = (
                extract_text_blocks(html),
                f" {' '.join((main_text or '').split())} ",
            )
            rows += [
                (*features, f" {block.text} " in expected)
                for block, features in zip(blocks, describe(blocks))
            ]
        return rows_to_columns(rows)

    schema = ", ".join([*(f"{name} double" for name in FEATURES), "is_content boolean"])
    return map_batches(
        examples.select(sanitize_text("html"), "main_text"), label_batch, schema
    )


def train_block_tree(
    labelled_blocks: DataFrame, max_depth: int = MAX_DEPTH
) -> BlockTree:
    """Fit the tree on `FEATURES` and `is_content`. Drops rows with nulls and raises ValueError if none remain."""
    train_df = checkpoint(
        labelled_blocks.select(
            *FEATURES, col("is_content").cast("double").alias("label")
        ).dropna()
    )
    if train_df.isEmpty():
        raise ValueError("There are no labelled blocks to learn from.")
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=MIN_BLOCKS_PER_LEAF, maxBins=256, seed=0
    )
    model = classifier.fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
            train_df
        )
    )
    # MLlib exposes tree nodes to Python only through the saved model.
    with Workspace(train_df.sparkSession, "block-tree") as workspace:
        model.save(workspace.path)
        nodes = workspace.spark.read.parquet(f"{workspace.path}/data").collect()
    splits = {
        node.id: (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold[0],
            node.leftChild,
            node.rightChild,
        )
        for node in nodes
        if node.leftChild >= 0
    }
    return BlockTree(
        splits,
        frozenset(
            node.id for node in nodes if node.id not in splits and node.prediction
        ),
    )


def extract_main_text(pages: DataFrame, tree: BlockTree) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from each row's `html`. Other columns are ignored.

    Character references are decoded, whitespace is collapsed, and blocks are joined in page order with single
    spaces. Each row is processed in full and independently, even if its id is null or duplicated. Null or empty
    pages, and pages without content, produce an empty string. Empty input returns no rows.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        return (
            batch["page_id"],
            batch["url"],
            [tree.main_text(html) for html in batch["text"].to_pylist()],
        )

    input_df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), sanitize_text("html")
    )
    return map_batches(input_df, extract_batch, "page_id long, url string, text string")
