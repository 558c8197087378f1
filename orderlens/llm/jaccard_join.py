"""Near-duplicate detection using a Jaccard similarity self-join on five-word shingle sets.

Documents with identical shingle sets are merged into one node, and the chosen-path search groups candidate nodes.
Exact similarities are then computed in tiles, so candidate pairs are never materialised:

- Nodes with too many unshared shingles are pruned, so pages that share only a template are never compared.
- Nodes that share groups get the same label, and each label is partitioned into blocks of bounded size.
- A tile is a pair of blocks. A node is sent to a tile only if it shares a group with the other block's label. Each
  pair of nodes belongs to one tile, so an edge is counted once regardless of how many search runs found it.
- A tile returns one row per node: its link count within the tile and the first node of its component.
- In a large label, the centroid is the set of shingles present in most nodes. By the triangle inequality, nodes
  within half the allowed distance of it (the core) are all linked, so they are counted without being compared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from orderlens.llm.chosen_path import ChosenPath, find_component_roots, embed
from orderlens.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    document_id,
    lookup_documents,
    select_with_key,
    split_join_candidates,
    row_as_struct,
    sanitize_text,
)
from orderlens.llm.words import (
    SHINGLE_WORDS,
    Words,
    mix64,
    hash_shingles,
    sorted_distinct,
)
from orderlens.llm.workers import (
    Columns,
    rows_to_columns,
    map_batches,
    returning_memory,
)
from orderlens.operators.components import connected_components
from orderlens.operators.joins import lookup_join
from orderlens.storage.scratch import Workspace, checkpoint

# A block holds about BLOCK_NODES nodes, or fewer if their total shingle count would exceed BLOCK_SHINGLES.
BLOCK_NODES = 512
BLOCK_SHINGLES = 500_000

# Up to this many blocks, comparing a label's nodes pairwise is cheaper than computing their centroid.
_MAX_PLAIN_BLOCKS = 2
_COLUMNS_PER_CHUNK = 2048


def compute_shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text. Texts with zero to four words yield one shingle."""
    words = Words.of(texts)
    hashes = words.hashes()
    return [
        (
            sorted_distinct(
                hash_shingles(hashes[start:end], min(SHINGLE_WORDS, end - start))
            )
            if end > start
            else np.array([xxh3_64_intdigest(texts[i].as_buffer())], np.uint64)
        )
        for i, (start, end) in enumerate(words.ranges())
    ]


def _compute_sketches(batch: pa.RecordBatch) -> Columns:
    sketches = (
        (xxh3_128_digest(shingles), len(shingles), *embed(shingles))
        for shingles in compute_shingle_sets(batch["text"])
    )
    return *batch.drop_columns("text").columns, *rows_to_columns(sketches)


def _count_pairwise_intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    elements = elements[order]
    set_ids = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
    group_starts = np.flatnonzero(np.append(True, elements[1:] != elements[:-1]))
    # Elements in the same sets share one weighted column, so a long shared passage costs no more than a word.
    membership_hashes = np.add.reduceat(mix64(set_ids.astype(np.uint64)), group_starts)
    _, inverse, weights = np.unique(
        membership_hashes, return_inverse=True, return_counts=True
    )
    column_ids = np.repeat(inverse, np.diff(group_starts, append=len(elements)))
    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, len(weights), _COLUMNS_PER_CHUNK):
        chunk_weights = weights[start : start + _COLUMNS_PER_CHUNK]
        in_chunk = (column_ids >= start) & (column_ids < start + _COLUMNS_PER_CHUNK)
        incidence = np.zeros((len(sets), len(chunk_weights)))
        incidence[set_ids[in_chunk], column_ids[in_chunk] - start] = 1
        intersections += (incidence * chunk_weights) @ incidence.T
    return intersections


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("node")
    shingle_sets = compute_shingle_sets(tile["text"].combine_chunks())
    intersections = _count_pairwise_intersections(shingle_sets)
    sizes = np.array([len(s) for s in shingle_sets])
    adjacency = intersections / (sizes[:, None] + sizes - intersections) >= threshold
    block, other_block, nodes, copies = (
        tile[name].to_numpy() for name in ("block", "other_block", "node", "copies")
    )
    adjacency &= other_block[:, None] == block
    np.fill_diagonal(adjacency, False)
    roots = find_component_roots(adjacency)
    return pa.table(
        {"node": nodes, "n_links": adjacency @ copies, "root": nodes[roots]}
    ).filter(roots >= 0)


def _n_blocks(block_nodes: int) -> Column:
    return ceil(
        greatest(count("*") / block_nodes, F.sum("n_shingles") / BLOCK_SHINGLES)
    ).alias("n_blocks")


def _with_labels(groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the nodes that belong to a group, each with the smallest node id of its largest group as `label`."""
    group_stats = groups.groupBy("group").agg(
        (-count("*")).alias("order"), F.min("node").alias("label")
    )
    label = F.min(struct("order", "label"))["label"].alias("label")
    labels = lookup_join(groups, group_stats, "group").groupBy("node").agg(label)
    return nodes.join(labels, "node").select(
        *KEY_COLUMNS, "node", "copies", "n_shingles", "label"
    )


def _extract_shingles(batch: pa.RecordBatch) -> Columns:
    return *batch.drop_columns("text").columns, [
        s.view(np.int64) for s in compute_shingle_sets(batch["text"])
    ]


def _find_prunable_nodes(candidates: DataFrame, threshold: float) -> DataFrame:
    """Return nodes that cannot reach the threshold because too many of their shingles are in no other candidate."""
    shingle_sets = map_batches(
        candidates.select("node", "text"),
        _extract_shingles,
        "node long, shingles array<long>",
    )
    exploded = shingle_sets.select(
        "node", size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    shingle_stats = exploded.groupBy("shingle").agg(
        count("*"), F.max("node"), F.max("size")
    )
    shingle_stats = shingle_stats.toDF("shingle", "n", "node", "size")
    unshared_counts = (
        shingle_stats.filter(col("n") == 1).groupBy("node", "size").count()
    )
    return unshared_counts.filter(
        (col("size") - col("count")) / col("size") < threshold
    ).select("node")


def _find_core_nodes(
    candidates: DataFrame, threshold: float, block_nodes: int, workspace: Workspace
) -> DataFrame:
    """Return nodes in large labels that are close enough to the centroid for every pair to meet the threshold."""
    label_stats = candidates.groupBy("label").agg(
        count("*").alias("size"), _n_blocks(block_nodes)
    )
    large_labels = workspace.save(
        label_stats.filter(col("n_blocks") > _MAX_PLAIN_BLOCKS), "crowded"
    )
    texts = lookup_join(candidates, large_labels, "label", "inner").select(
        "label", "size", "node", "text"
    )
    sets = checkpoint(
        map_batches(
            texts,
            _extract_shingles,
            "label long, size long, node long, shingles array<long>",
        )
    )
    by_shingle = sets.select(
        "label", "size", explode("shingles").alias("shingle")
    ).groupBy("label", "size", "shingle")
    majority_shingles = by_shingle.count().filter(2 * col("count") > col("size"))
    centroids = majority_shingles.groupBy("label").agg(
        collect_list("shingle").alias("centre")
    )
    intersection_size = size(array_intersect("shingles", "centre"))
    similarity = intersection_size / (
        size("shingles") + size("centre") - intersection_size
    )
    return (
        lookup_join(sets, centroids, "label", "inner")
        .filter(similarity > (1 + threshold) / 2)
        .select("node")
    )


def _compute_tile_edges(
    assignments: DataFrame, groups: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Compute each node's `n_links` and `root` for every tile in which it has an edge."""
    bucket = struct("label", "is_core", "n_blocks")
    group_buckets = (
        groups.join(assignments, "node")
        .groupBy("group")
        .agg(sort_array(collect_set(bucket)).alias("sides"))
    )
    candidate_buckets = array_distinct(flatten(collect_set("sides"))).alias("sides")
    node_buckets = assignments.join(
        lookup_join(groups, group_buckets, "group")
        .groupBy("node")
        .agg(candidate_buckets),
        "node",
    ).join(texts, "node")
    replicated = (
        node_buckets.withColumn("other", explode("sides"))
        .filter(~(col("is_core") & (col("other") == bucket)))
        .withColumn("slot", explode(sequence(lit(0), col("other.n_blocks") - 1)))
        .select(
            xxhash64("label", "is_core", pmod(xxhash64("node"), "n_blocks")).alias(
                "block"
            ),
            xxhash64("other.label", "other.is_core", "slot").alias("other_block"),
            "node",
            "copies",
            "text",
        )
    )
    tiles = replicated.withColumns(
        {"low": least("block", "other_block"), "high": greatest("block", "other_block")}
    )

    def verify(tile: pa.Table) -> pa.Table:
        with returning_memory():
            return _verify_tile(tile, threshold)

    return tiles.groupBy("low", "high").applyInArrow(
        verify, "node long, n_links long, root long"
    )


def _compute_core_edges(assignments: DataFrame) -> DataFrame:
    """Compute each core node's `n_links` and `root` within its core."""
    core_nodes = assignments.filter("is_core")
    core_stats = core_nodes.groupBy("label").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    return lookup_join(core_nodes, core_stats, "label").select(
        "node", (col("total") - col("copies")).alias("n_links"), "root"
    )


def _compute_edges(
    docs: DataFrame,
    nodes: DataFrame,
    search: ChosenPath,
    block_nodes: int,
    workspace: Workspace,
) -> DataFrame:
    """Return each linked `node` with its total `n_links` and the `roots` from its tiles and its core."""
    groups = workspace.save(search.candidate_groups(nodes, workspace), "groups")
    labelled = workspace.save(_with_labels(groups, nodes), "labels")
    candidates = workspace.save(
        lookup_documents(labelled, select_with_key(docs, sanitize_text())), "candidates"
    )
    core_nodes = _find_core_nodes(
        candidates, search.threshold, block_nodes, workspace
    ).withColumn("is_core", lit(True))
    eligible_nodes = labelled.join(
        _find_prunable_nodes(candidates, search.threshold), "node", "left_anti"
    )
    flagged_nodes = workspace.save(
        eligible_nodes.join(core_nodes, "node", "left").fillna({"is_core": False}),
        "sided",
    )
    block_counts = flagged_nodes.groupBy("label", "is_core").agg(_n_blocks(block_nodes))
    split_buckets = workspace.save(block_counts.filter(col("n_blocks") > 1), "divided")
    assignments = workspace.save(
        lookup_join(flagged_nodes, split_buckets, ["label", "is_core"]).fillna(
            {"n_blocks": 1}
        ),
        "placed",
    )
    tile_edges = _compute_tile_edges(
        assignments, groups, candidates.select("node", "text"), search.threshold
    )
    by_node = tile_edges.unionByName(_compute_core_edges(assignments)).groupBy("node")
    return workspace.save(
        by_node.agg(
            F.sum("n_links").alias("n_links"), collect_set("root").alias("roots")
        ),
        "links",
    )


def _with_components(links: DataFrame) -> DataFrame:
    """Assign each node its smallest root's component. Most nodes have one root, so the graph of roots is small."""
    with_root = links.withColumn("root", array_min("roots"))
    components = connected_components(
        with_root.select("root", explode("roots").alias("other")), "root", "other"
    )
    with_component = lookup_join(
        with_root, components.select(col("node").alias("root"), "component"), "root"
    )
    return with_component.select(
        "node", "n_links", coalesce("component", "root").alias("component")
    )


def _build_clusters(docs: DataFrame, search: ChosenPath, block_nodes: int) -> DataFrame:
    """Return each row's key along with the output columns of `find_near_duplicate_clusters`."""
    with Workspace(docs.sparkSession, "jaccard-join") as workspace:
        schema = f"{KEY_SCHEMA}, doc_id long, digest binary, n_shingles long, signature binary, sketch binary"
        sketches = workspace.save(
            map_batches(
                select_with_key(docs, document_id(), sanitize_text()),
                _compute_sketches,
                schema,
            ),
            "sketches",
        )
        first_row = F.min(
            struct(*KEY_COLUMNS, "n_shingles", "signature", "sketch")
        ).alias("first")
        deduplicated = (
            sketches.groupBy("digest")
            .agg(count("*").alias("copies"), first_row)
            .select("digest", "copies", "first.*")
        )
        nodes = workspace.save(
            deduplicated.withColumn("node", monotonically_increasing_id()), "nodes"
        )

        links = _with_components(
            _compute_edges(docs, nodes, search, block_nodes, workspace)
        )
        node_components = nodes.join(links, "node", "left").select(
            "digest",
            coalesce("component", "node").alias("component"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        doc_components = checkpoint(
            sketches.select(*KEY_COLUMNS, "doc_id", "digest")
            .join(node_components, "digest")
            .drop("digest")
        )

    row_key = struct(*KEY_COLUMNS, "doc_id")
    clusters = doc_components.groupBy("component").agg(
        F.min(row_key).alias("leader"), count("*").alias("class_size")
    )
    cluster_id = col("leader.doc_id").alias("class_id")
    is_representative = (row_key == col("leader")).alias("kept")
    return lookup_join(doc_components, clusters, "component").select(
        *KEY_COLUMNS, "doc_id", cluster_id, "class_size", "n_links", is_representative
    )


def find_near_duplicate_clusters(
    docs: DataFrame, search: ChosenPath = ChosenPath(), block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `class_id`, `class_size`, `n_links` and `kept` for each row.

    Two rows are linked if their exact similarity meets the search threshold. There are no false positives, and each
    true link is found with probability at least the search's recall. A cluster is a connected component. Its
    representative is marked `kept` and supplies the `class_id`: the row with the smallest `doc_id`, with nulls last
    and ties broken by a hash of the text.

    Case, punctuation and whitespace are ignored. Texts under five words match only texts with the same words, and
    texts without words match only identical texts; null is treated as empty. Duplicate rows are linked to each other
    and get the same result. Other columns are ignored. Empty input returns no rows.
    """
    return _build_clusters(docs, search, block_nodes).drop(*KEY_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame, search: ChosenPath = ChosenPath(), block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Keep exactly one row per cluster, as chosen by `find_near_duplicate_clusters`, with all its columns."""
    duplicate_keys = checkpoint(
        _build_clusters(docs, search, block_nodes)
        .filter(col("class_size") > 1)
        .select(*KEY_COLUMNS, "kept")
    )
    candidates, singletons = split_join_candidates(
        select_with_key(docs, row_as_struct()), duplicate_keys
    )
    representatives = candidates.dropDuplicates(KEY_COLUMNS).join(
        duplicate_keys.filter(~col("kept")), KEY_COLUMNS, "left_anti"
    )
    return singletons.union(representatives).select("row.*")
