"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from orderlens.operators.joins import lookup_join
from orderlens.storage.scratch import Workspace, checkpoint


def _normalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Drop self-loops and deduplicate edges, ordering the endpoints as `a` < `b`."""
    non_loop_edges = edges.filter(col(src_col) != col(dst_col))
    return non_loop_edges.select(
        least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
    ).distinct()


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each `node` the `parent` with the lowest seeded hash among itself and its neighbors."""
    min_endpoint = least(
        *(
            struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("id"))
            for endpoint in ("a", "b")
        )
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("parent"))


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each endpoint with its parent and normalize the resulting edges."""
    for endpoint in ("a", "b"):
        edges = edges.join(
            parents.select(
                col("node").alias(endpoint), col("parent").alias(f"new_{endpoint}")
            ),
            endpoint,
        )
    return _normalize_edges(edges, "new_a", "new_b")


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated `node` with its `component` (the smallest reachable node) and the component's `size`.

    Each iteration merges every node into a random neighbor, shrinking the graph by a constant factor even for
    a long chain. The iteration count is logarithmic in the number of nodes, and the total cost is a few passes
    over the edges. Neighbors are aggregated rather than collected, so high-degree nodes are not a bottleneck.
    """
    with Workspace(df.sparkSession, "components") as workspace:
        edges = workspace.save(_normalize_edges(df, src_col, dst_col), "edges")
        levels = []
        for iteration in count():
            levels.append(
                workspace.save(
                    _choose_parents(edges, seed=iteration), f"parents-{iteration}"
                )
            )
            edges = workspace.save(
                _contract_edges(edges, levels[-1]), f"edges-{iteration}"
            )
            if edges.isEmpty():
                break

        roots = levels.pop().withColumnRenamed("parent", "root")
        for parents in reversed(levels):
            parent_roots = roots.withColumnRenamed("node", "parent")
            roots = parents.join(parent_roots, "parent", "left").select(
                "node", coalesce("root", "parent").alias("root")
            )
        roots = checkpoint(roots)

    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(roots, components, "root").select("node", "component", "size")
