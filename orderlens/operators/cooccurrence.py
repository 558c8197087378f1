"""Frequent item pair mining without enumerating every pair in every basket.

Two items that share two baskets form a 4-cycle in the bipartite basket-item graph. Each cycle is found from its
highest-degree vertex (Chiba and Nishizeki, 1985), so the cost per membership is the minimum of basket size and
item frequency. Large baskets of rare items are therefore as cheap as frequent items in small baskets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from orderlens.operators.joins import union_by_name
from orderlens.operators.skew import skew_join
from orderlens.storage.scratch import checkpoint

# Large groups are salted into slices of roughly this many members to spread the join across tasks.
SLICE_SIZE = 256


def _join_group_members(
    probes: DataFrame, members: DataFrame, slice_size: int
) -> DataFrame:
    """Pair each `asker` with every smaller `member` of its `group` via a salted join. Both sides need the group's `size`."""
    n_slices = ceil(col("size") / slice_size)
    replicated_probes = probes.select(
        "group", "asker", explode(sequence(lit(0), n_slices - 1)).alias("slice")
    )
    salted_members = members.select(
        "group", "member", pmod(xxhash64("member"), n_slices).alias("slice")
    )
    return replicated_probes.join(salted_members, ["group", "slice"]).filter(
        col("asker") > col("member")
    )


def _pairs_within_groups(members: DataFrame, slice_size: int) -> DataFrame:
    return _join_group_members(
        members.withColumnRenamed("member", "asker"), members, slice_size
    )


def _with_degrees(memberships: DataFrame) -> DataFrame:
    """Add basket `size` and item `popularity`, dropping rows where either is 1, as they cannot be in a cycle."""
    enriched_df = memberships
    for key, degree_col in (("basket", "size"), ("item", "popularity")):
        degrees = (
            memberships.groupBy(key)
            .agg(count("*").alias(degree_col))
            .filter(col(degree_col) > 1)
        )
        enriched_df = skew_join(enriched_df, degrees, key, "inner")
    return enriched_df


def _pairs_in_small_baskets(memberships: DataFrame, slice_size: int) -> DataFrame:
    """Return one row per item pair and basket where the basket size is at most the higher item popularity."""
    members = memberships.select(
        col("basket").alias("group"),
        "size",
        struct("popularity", "item").alias("member"),
    )
    probes = members.filter(col("size") <= col("member.popularity")).withColumnRenamed(
        "member", "asker"
    )
    items = col("asker.item"), col("member.item")
    pairs = _join_group_members(probes, members, slice_size)
    return pairs.select(least(*items).alias("item_a"), greatest(*items).alias("item_b"))


def _pairs_in_two_large_baskets(
    large_memberships: DataFrame, slice_size: int
) -> DataFrame:
    """Return, at least once, every item pair that shares two baskets larger than the popularity of both items.

    A self-join on item finds the basket intersections, and every item pair within an intersection qualifies.
    If a basket's intersections would generate more pairs than the basket itself, all its pairs are emitted instead.
    """
    baskets_by_item = large_memberships.select("item", "popularity", "basket").toDF(
        "group", "size", "member"
    )
    basket_pairs = _pairs_within_groups(baskets_by_item, slice_size).select(
        "member", "asker", "group"
    )
    shared_items = checkpoint(basket_pairs.toDF("basket", "other", "item"))
    overlaps = (
        shared_items.groupBy("basket", "other")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    costs = overlaps.groupBy("basket").agg(F.sum(col("size") ** 2).alias("cost"))
    high_cost_memberships = skew_join(
        large_memberships, costs, "basket", "inner"
    ).filter(col("cost") > col("size") ** 2)
    full_baskets = checkpoint(
        high_cost_memberships.select(
            "basket", col("basket").alias("other"), "item", "size"
        )
    )
    remaining_overlaps = skew_join(
        overlaps, full_baskets.select("basket").distinct(), "basket", "left_anti"
    )
    groups = full_baskets.unionByName(
        skew_join(shared_items, remaining_overlaps, ["basket", "other"], "inner")
    )
    members = checkpoint(
        groups.select(struct("basket", "other"), "size", "item").toDF(
            "group", "size", "member"
        )
    )
    return _pairs_within_groups(members, slice_size).select(
        col("member").alias("item_a"), col("asker").alias("item_b")
    )


def find_candidate_pairs(
    memberships: DataFrame, slice_size: int = SLICE_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate pairs (with one `in_small` row per shared small basket) and the large-basket memberships."""
    enriched_df = checkpoint(_with_degrees(memberships))
    large_memberships = enriched_df.filter(col("size") > col("popularity"))
    small_basket_pairs = _pairs_in_small_baskets(enriched_df, slice_size).withColumn(
        "in_small", lit(True)
    )
    return (
        union_by_name(
            [
                small_basket_pairs,
                _pairs_in_two_large_baskets(large_memberships, slice_size),
            ]
        ),
        large_memberships,
    )


def find_frequent_pairs(
    memberships: DataFrame, min_baskets: int = 2, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Return the exact set of pairs `item_a` < `item_b` sharing at least `min_baskets` baskets, with `n_baskets`.

    `memberships` must hold distinct (`basket`, `item`) rows and is scanned several times. Basket size is not capped.
    """
    if min_baskets < 2:
        raise ValueError(
            "Pairs are only found where they repeat: min_baskets must be at least 2."
        )
    candidates, large_memberships = find_candidate_pairs(memberships, slice_size)
    pairs = candidates.groupBy("item_a", "item_b").agg(
        count("in_small").alias("n_small")
    )

    # Each large basket's size exceeds the item's popularity, so these lists are shorter than sqrt(total memberships).
    large_baskets = large_memberships.groupBy("item").agg(collect_list("basket"))
    for side in ("a", "b"):
        pairs = skew_join(
            pairs, large_baskets.toDF(f"item_{side}", f"large_{side}"), f"item_{side}"
        )
    n_baskets = col("n_small") + coalesce(
        array_size(array_intersect("large_a", "large_b")), lit(0)
    )
    return pairs.select("item_a", "item_b", n_baskets.alias("n_baskets")).filter(
        col("n_baskets") >= min_baskets
    )
