"""A generalised suffix array with longest common prefix (LCP) lengths, built using only DataFrame functions.

Uses prefix doubling (Manber and Myers, 1993): once suffixes are ranked by their first h symbols, the pair of ranks
at positions i and i + h orders them by their first 2h. Only distinct pairs are sorted, so a frequent prefix costs
one row. Suffixes that are equal up to the compared depth share a rank. Ranks are increasing but not consecutive.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from orderlens.storage.scratch import Workspace

_END_SENTINEL = -1

# `monotonically_increasing_id` stores the row number in this many low bits, and the partition id in the bits above.
_ROW_BITS = 33


def with_preceding_max(
    df: DataFrame, value: Column, output_col: str, *keys: str
) -> DataFrame:
    """Add the maximum of `value` over all rows with the same keys and a lower `rank`.

    Each sorted partition of ranks is scanned independently. Only one row per partition and key is needed to combine
    results across partitions.
    """
    with_blocks = df.withColumns(
        {"_block": shiftright("rank", _ROW_BITS), "_value": value}
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_maxima = with_blocks.groupBy(*keys, "_block").agg(
        F.max("_value").alias("_value")
    )
    prefix_maxima = block_maxima.select(
        *keys, "_block", F.max("_value").over(preceding_blocks).alias("_carried")
    )
    preceding_max = coalesce(F.max("_value").over(preceding_rows), "_carried")
    return with_blocks.join(prefix_maxima, [*keys, "_block"]).select(
        *df.columns, preceding_max.alias(output_col)
    )


@dataclass(frozen=True)
class SuffixArray:
    """Ranked `suffixes`, plus one table per doubling step that maps each `rank` to its `head` and `tail` ranks."""

    suffixes: DataFrame
    doublings: list[DataFrame]

    @classmethod
    def build(
        cls,
        symbols: DataFrame,
        key_cols: Sequence[str],
        depth: int,
        workspace: Workspace,
    ) -> "SuffixArray":
        """Sort the suffixes by at least their first `depth` symbols.

        Each input row has the `key_cols` that identify its sequence, its `position` in that sequence, its symbol as
        a non-negative `rank`, and its suffix length (including itself) as `remaining`. Other columns are preserved.
        """
        suffixes, doublings = symbols, []
        while (prefix_length := 2 ** len(doublings)) < depth:
            tail_rank = lead("rank", prefix_length).over(
                Window.partitionBy(*key_cols).orderBy("position")
            )
            pairs = suffixes.withColumn(
                "tail",
                when(col("remaining") > prefix_length, tail_rank).otherwise(
                    _END_SENTINEL
                ),
            )
            pairs = workspace.save(
                pairs.withColumnRenamed("rank", "head"), f"pairs-{prefix_length}"
            )
            sorted_pairs = (
                pairs.select("head", "tail").distinct().orderBy("head", "tail")
            )
            ranked_pairs = sorted_pairs.withColumn(
                "rank", monotonically_increasing_id()
            )
            doublings.append(workspace.save(ranked_pairs, f"ranks-{prefix_length}"))
            suffixes = pairs.join(doublings[-1], ["head", "tail"]).drop("head", "tail")
        return cls(workspace.save(suffixes, "suffixes"), doublings)

    def with_common_prefix(self, ranks: DataFrame) -> DataFrame:
        """Add `lcp`, the length of the prefix shared with the previous rank. Expects one row per `rank`.

        Both ranks are decomposed by walking the doubling steps in reverse. If the heads match, their length is added
        and the tails are compared next; otherwise the comparison continues within the heads. The cost is therefore
        independent of the LCP length.
        """
        # Give exhausted suffixes a unique negative join key, which matches nothing and avoids partition skew.
        sentinel_key = -1 - col("rank")
        pairs = with_preceding_max(ranks, col("rank"), "other").withColumns(
            {"one": col("rank"), "lcp": lit(0)}
        )
        for level, doubling in reversed(list(enumerate(self.doublings))):
            for side in ("one", "other"):
                rank_lookup = doubling.withColumnsRenamed(
                    {"rank": side, "head": f"{side}_head", "tail": f"{side}_tail"}
                )
                pairs = pairs.withColumn(
                    side, when(col(side) >= 0, col(side)).otherwise(sentinel_key)
                )
                pairs = pairs.join(rank_lookup, side, "left")
            same_head = col("one_head") == col("other_head")
            pairs = pairs.select(
                *ranks.columns,
                (col("lcp") + when(same_head, 2**level).otherwise(0)).alias("lcp"),
                when(same_head, col("one_tail"))
                .otherwise(col("one_head"))
                .alias("one"),
                when(same_head, col("other_tail"))
                .otherwise(col("other_head"))
                .alias("other"),
            )
        return pairs.select(*ranks.columns, "lcp")
