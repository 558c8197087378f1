"""Candidate generation for set similarity joins with the Chosen Path method (Christiani, Pagh and Sivertsen, 2018).

Each set is embedded as 128 MinHash tokens. A run starts with all sets in one bucket. Each bucket samples a few token
positions and is split by the tokens at those positions, so two sets stay on the same path as long as they agree on
every sampled token. Small buckets are compared by brute force. Large buckets are split again unless most of their sets
are similar, in which case splitting would only replicate them. All runs share the same shuffles.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from orderlens.llm.words import mix64
from orderlens.llm.workers import Columns, map_batches, to_text_buffer
from orderlens.operators.joins import lookup_join, union_by_name
from orderlens.operators.skew import MAX_BROADCAST_KEYS
from orderlens.storage.scratch import Workspace

N_TOKENS = 128

# A bucket that is still oversized after this many splits is emitted as a single candidate group.
MAX_DEPTH = 12

# Expected number of child buckets in which a pair at the similarity threshold collides.
_BRANCHING_FACTOR = 1.2

# A bucket is dense once its mean similarity reaches this fraction of the threshold. Splitting would barely shrink it.
_DENSE_FRACTION = 0.55

_TOKEN_BYTES = 4
_PERMUTATIONS = (mix64(np.arange(N_TOKENS, dtype=np.uint64)) | np.uint64(1)).astype(
    np.uint32
)[:, None]
_ELEMENTS_PER_CHUNK = 2048
_N_DRAWS = 1000


def _compute_minhash(elements: np.ndarray) -> np.ndarray:
    if len(elements) > _ELEMENTS_PER_CHUNK:
        chunks = np.array_split(elements, len(elements) // _ELEMENTS_PER_CHUNK + 1)
        return _compute_minhash(np.concatenate(list(map(_compute_minhash, chunks))))
    return elements[(_PERMUTATIONS * elements.astype(np.uint32)).argmin(axis=1)]


def embed(elements: np.ndarray) -> tuple[bytes, bytes]:
    """Return the MinHash `signature` and `sketch` (one byte per token) of a non-empty set of 64-bit hashes."""
    tokens = (_compute_minhash(elements) >> np.uint64(32)).astype(np.uint32)
    return tokens.tobytes(), tokens.astype(np.uint8).tobytes()


def _to_sketch_matrix(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(to_text_buffer(sketches)[0], np.uint8).reshape(-1, N_TOKENS)


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, or -1 for nodes without edges.

    The adjacency matrix must be symmetric.
    """
    roots = np.full(len(adjacency), -1)
    for node in np.flatnonzero(adjacency.any(axis=0)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


@dataclass(frozen=True)
class ChosenPath:
    """Similarity search that finds each pair with Jaccard similarity `threshold` with probability `recall`."""

    threshold: float = 0.8
    recall: float = 0.995
    max_bucket_size: int = 512
    seed: int = 0

    @property
    def branching(self) -> float:
        """Average number of token positions sampled per bucket."""
        return _BRANCHING_FACTOR / self.threshold

    @property
    def max_unequal_tokens(self) -> int:
        """Token mismatch limit. Pairs that exceed it are at least four standard deviations below the threshold."""
        stddev = math.sqrt(N_TOKENS * self.threshold * (1 - self.threshold))
        return math.ceil(N_TOKENS * (1 - self.threshold) + 4 * stddev)

    def n_runs(self) -> int:
        """Return the number of runs needed to reach the target recall for a pair at the threshold and maximum depth.

        The paths shared by a pair form a branching process. Its extinction probability is computed for each possible
        number of matching tokens.
        """
        mismatches = np.arange(min(self.max_unequal_tokens, N_TOKENS) + 1)
        combinations = np.array([float(math.comb(N_TOKENS, n)) for n in mismatches])
        likelihood = (
            combinations
            * (1 - self.threshold) ** mismatches
            * self.threshold ** (N_TOKENS - mismatches)
        )
        if self.recall >= likelihood.sum():
            raise ValueError(f"No number of runs reaches a recall of {self.recall}.")
        p_extra_child, min_children = math.modf(self.branching)
        p_extinct = np.zeros(len(mismatches))
        for _ in range(MAX_DEPTH):
            p_child_extinct = 1 - (1 - mismatches / N_TOKENS) * (1 - p_extinct)
            p_extinct = p_child_extinct**min_children * (
                1 - p_extra_child + p_extra_child * p_child_extinct
            )
        return next(
            runs
            for runs in count(1)
            if likelihood @ (1 - p_extinct**runs) >= self.recall
        )

    def candidate_groups(self, sets: DataFrame, workspace: Workspace) -> DataFrame:
        """Return (`group`, `node`) rows that assign potentially similar sets to the same group.

        `sets` must have `node`, `signature` and `sketch` columns.
        """
        embeddings = sets.select("node", "signature", "sketch")
        run = explode(sequence(lit(1), lit(self.n_runs()))).alias("run")
        pending = embeddings.select("*", run).withColumn(
            "path", xxhash64("run", lit(self.seed))
        )
        small, dense = [], []
        for depth in range(MAX_DEPTH):
            children = self._split(pending)
            oversized = (
                children.groupBy("path")
                .count()
                .filter(col("count") > self.max_bucket_size)
            )
            large_paths = workspace.save(oversized.select("path"), f"paths-{depth}")
            small.append(
                lookup_join(
                    children.select("path", "node"), large_paths, "path", "left_anti"
                )
            )
            if large_paths.isEmpty():
                break
            large = workspace.save(
                _get_path_members(large_paths, children, embeddings), f"large-{depth}"
            )
            dense_paths = workspace.save(self._dense_paths(large), f"dense-{depth}")
            dense.append(large.join(dense_paths, "path", "left_semi"))
            pending = large.join(dense_paths, "path", "left_anti")
        else:
            dense.append(pending)
        dense_groups = (
            members.select(col("path").alias("group"), "node") for members in dense
        )
        return union_by_name(
            [
                self._brute_force(union_by_name(small), sets.select("node", "sketch")),
                *dense_groups,
            ]
        )

    def _split(self, members: DataFrame) -> DataFrame:
        """Assign each bucket member to one child bucket per sampled token position."""
        uniform = pmod(xxhash64("path"), lit(_N_DRAWS)) / _N_DRAWS
        draw = explode(sequence(lit(1), floor(uniform + self.branching))).alias("draw")
        position = pmod(xxhash64("path", "draw"), lit(N_TOKENS)).cast("int")
        token = substring("signature", position * _TOKEN_BYTES + 1, _TOKEN_BYTES)
        child_path = xxhash64("path", "draw", token).alias("path")
        return members.select("*", draw).select(
            child_path, "node", "signature", "sketch"
        )

    def _dense_paths(self, members: DataFrame) -> DataFrame:
        """Return the paths of buckets whose mean pairwise similarity is too high for splitting to help.

        Each token is mapped to +1 or -1. The mean product of two sets' signs estimates their similarity, so the mean
        over all pairs follows from the bucket's squared mean signs, which are partially aggregated before the shuffle.
        """
        positions = sequence(lit(1), lit(N_TOKENS))
        signs = transform(
            positions,
            lambda pos: when(substring("sketch", pos, 1) < b"\x80", 1.0).otherwise(
                -1.0
            ),
        )
        means = vector_to_array(Summarizer.mean(array_to_vector(signs)))
        buckets = members.groupBy("path").agg(
            F.count("*").alias("size"), means.alias("means")
        )
        mean_with_self_pairs = (
            aggregate("means", lit(0.0), lambda acc, mean: acc + mean * mean) / N_TOKENS
        )
        similarity = (col("size") * mean_with_self_pairs - 1) / (col("size") - 1)
        return buckets.filter(similarity >= _DENSE_FRACTION * self.threshold).select(
            "path"
        )

    def _brute_force(self, members: DataFrame, sketches: DataFrame) -> DataFrame:
        """Compare sketches pairwise within each small bucket and group similar ones into connected components."""
        buckets = members.groupBy("path").agg(
            sort_array(collect_list("node")).alias("nodes")
        )
        # Deduplicate buckets, since many paths end up with the same members.
        distinct_buckets = (
            buckets.filter(size("nodes") > 1)
            .groupBy("nodes")
            .agg(F.min("path").alias("path"))
        )
        bucket_sketches = (
            distinct_buckets.select("path", explode("nodes").alias("node"))
            .join(sketches, "node")
            .groupBy("path")
            .agg(
                sort_array(collect_list(struct("node", "sketch"))).alias("members"),
                F.sum(length("sketch")).alias("n_bytes"),
            )
        )
        cluster_batch = partial(
            _cluster_similar_sketches, max_unequal=self.max_unequal_tokens
        )
        components = map_batches(
            bucket_sketches, cluster_batch, "path long, root long, node long"
        )
        return components.select(xxhash64("path", "root").alias("group"), "node")


def _get_path_members(
    paths: DataFrame, children: DataFrame, embeddings: DataFrame
) -> DataFrame:
    """Filter `children` to the materialized `paths`.

    If there are too many paths to broadcast, semi-join only the ids and join the embeddings back afterwards.
    """
    if paths.count() <= MAX_BROADCAST_KEYS:
        return children.join(broadcast(paths), "path", "left_semi")
    return lookup_join(
        children.select("path", "node"), paths, "path", "left_semi"
    ).join(embeddings, "node")


def _cluster_similar_sketches(batch: pa.RecordBatch, max_unequal: int) -> Columns:
    members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
    sizes = batch["members"].value_lengths()
    bucket_roots = []
    for sketches in np.split(
        _to_sketch_matrix(members["sketch"]), np.cumsum(sizes)[:-1]
    ):
        adjacency = (sketches[:, None] != sketches).sum(
            axis=2, dtype=np.uint8
        ) <= max_unequal
        np.fill_diagonal(adjacency, False)
        bucket_roots.append(find_component_roots(adjacency))
    roots = np.concatenate(bucket_roots)
    return [
        column[roots >= 0]
        for column in (
            np.repeat(batch["path"], sizes),
            roots,
            members["node"].to_numpy(),
        )
    ]
