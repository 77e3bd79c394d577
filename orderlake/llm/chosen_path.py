"""Candidate pair generation for set similarity joins, using Chosen Path trees.

The method follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join"
(2018). Each tree node samples one or two MinHash signature positions, 1 / threshold on average,
and partitions its sets into child nodes by their token at each position. A pair at the threshold
therefore shares one child per node on average, while dissimilar pairs separate quickly. Clusters
of near-duplicates never separate and every fork would replicate them, so these dense nodes are
not split further.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.corpus import checkpoint_to_parquet
from orderlake.llm.ragged import Ragged, splitmix64, connected_components
from orderlake.llm.shingles import SIGNATURE_LENGTH
from orderlake.llm.tasks import Columns, map_groups, map_portions
from orderlake.operators.joins import lookup
from orderlake.sources.tables import union_all

# Tree levels to descend in each round before shuffling to decide which nodes to split further.
_LEVELS_PER_ROUND = (4, 4, 4)
# Share of the false negative budget allotted to the signature filter. A loose filter is cheap.
_SIGNATURE_FALSE_NEGATIVE_RATE = 0.01


@dataclass(frozen=True)
class Forest:
    """A Chosen Path forest sized to find a pair at ``threshold`` with probability ``recall``.

    Nodes with at most ``small_node`` sets are compared exhaustively.
    """

    threshold: float
    recall: float = 0.9999
    small_node: int = 64

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must be from 0.5 to 1, and recall between 0 and 1"
            )

    @property
    def fork_chance(self) -> float:
        return 1 / self.threshold - 1

    @cached_property
    def n_trees(self) -> int:
        """Trees needed to meet ``recall`` at maximum depth, over all signature match rates."""
        match_rate, miss_prob = np.linspace(0, 1, SIGNATURE_LENGTH + 1), 0.0
        for _ in range(sum(_LEVELS_PER_ROUND)):
            branch_miss = 1 - match_rate * (1 - miss_prob)
            miss_prob = (
                1 - self.fork_chance
            ) * branch_miss + self.fork_chance * branch_miss**2
        miss_budget = (1 - self.recall) * (1 - _SIGNATURE_FALSE_NEGATIVE_RATE)
        return next(
            n for n in count(1) if self._agreement_chances @ miss_prob**n <= miss_budget
        )

    @property
    def fewest_equal_tokens(self) -> int:
        """Minimum number of matching signature positions for a pair to be compared exactly."""
        miss_budget = (1 - self.recall) * _SIGNATURE_FALSE_NEGATIVE_RATE
        return int(np.searchsorted(np.cumsum(self._agreement_chances), miss_budget))

    @cached_property
    def _agreement_chances(self) -> np.ndarray:
        """Binomial distribution of the signature match count for a pair at the threshold."""
        n, p = SIGNATURE_LENGTH, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


def assign_leaves(signatures: DataFrame, forest: Forest) -> DataFrame:
    """Return one row per document and leaf ``node``, excluding singleton leaves.

    ``signatures`` has the columns ``doc_id`` and ``signature``. In the result, ``n`` is the leaf
    size and ``other`` its minimum ``doc_id``. A leaf is either a small node, or the union of the
    large nodes with the same ``other`` that are dense or have reached the maximum depth.
    """
    small_nodes = []
    unsplit_nodes = []
    frontier = signatures
    for levels in _LEVELS_PER_ROUND:
        descend = partial(_descend, forest, levels)
        assignments = map_portions(
            frontier, descend, "node long, doc_id long", "signature"
        )
        # The first round produces so many nodes that recomputing is cheaper than checkpointing.
        shared_nodes = checkpoint_to_parquet(
            _shared_nodes(
                checkpoint_to_parquet(assignments) if small_nodes else assignments
            )
        )

        small_nodes.append(shared_nodes.where(F.col("n") <= forest.small_node))
        large_nodes = shared_nodes.where(F.col("n") > forest.small_node)
        if large_nodes.isEmpty():
            break
        signatures = checkpoint_to_parquet(
            lookup(
                signatures,
                large_nodes.select("doc_id").distinct(),
                "doc_id",
                "left_semi",
            )
        )
        dense_nodes = checkpoint_to_parquet(
            _find_dense_nodes(large_nodes, signatures, forest)
        )
        unsplit_nodes.append(lookup(large_nodes, dense_nodes, "node", "left_semi"))
        large_nodes = lookup(large_nodes, dense_nodes, "node", "left_anti")
        frontier = lookup(
            large_nodes.select("node", "doc_id"), signatures, "doc_id", "inner"
        )
    # Many trees find the same dense cluster, so merge and deduplicate those nodes.
    merged = union_all([*unsplit_nodes, large_nodes]).select(
        F.xxhash64("other").alias("node"), "doc_id"
    )
    return union_all(
        [*small_nodes, checkpoint_to_parquet(_shared_nodes(merged.distinct()))]
    )


def find_candidate_edges(
    leaves: DataFrame, signatures: DataFrame, forest: Forest
) -> DataFrame:
    """Return edges (``doc_id``, ``other``) that connect each similar pair, possibly transitively.

    Each leaf emits at most one edge per set: a spanning forest over the similar signatures for a
    small leaf, and a star graph for a large one.
    """
    is_small = F.col("n") <= forest.small_node
    leaf_signatures = lookup(
        leaves.where(is_small).select("node", "doc_id"), signatures, "doc_id", "inner"
    )
    compare = partial(_compare_all_pairs, forest.fewest_equal_tokens)
    edges = map_groups(
        leaf_signatures, "node", compare, "doc_id long, other long", "signature"
    )
    return edges.union(leaves.where(~is_small).select("doc_id", "other"))


def _shared_nodes(assignments: DataFrame) -> DataFrame:
    """Drop singleton nodes and add each node's size ``n`` and minimum ``doc_id`` as ``other``."""
    node_stats = assignments.groupBy("node").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("other")
    )
    return lookup(assignments, node_stats.where(F.col("n") > 1), "node", "inner")


def _find_dense_nodes(
    nodes: DataFrame, signatures: DataFrame, forest: Forest
) -> DataFrame:
    """Return the nodes whose sets, on average, pass the signature filter against ``other``."""
    representatives = signatures.select(
        F.col("doc_id").alias("other"), F.col("signature").alias("first")
    )
    pairs = lookup(
        nodes.select("doc_id", "other").distinct(), signatures, "doc_id", "inner"
    )
    pairs = lookup(pairs, representatives, "other", "inner")
    match_counts = map_portions(
        pairs,
        _count_signature_matches,
        "doc_id long, other long, n_equal long",
        "signature",
    )
    return (
        lookup(nodes, match_counts, ["doc_id", "other"], "inner")
        .groupBy("node")
        .agg(F.avg("n_equal").alias("n_equal"))
        .where(F.col("n_equal") >= forest.fewest_equal_tokens)
        .select("node")
    )


def _count_signature_matches(batch: pa.RecordBatch) -> Columns:
    n_equal = (_tokens(batch) == _tokens(batch, "first")).sum(axis=1)
    return {"doc_id": batch["doc_id"], "other": batch["other"], "n_equal": n_equal}


def _descend(forest: Forest, levels: int, batch: pa.RecordBatch) -> Columns:
    """Route each set down ``levels`` levels from its ``node``, or from all roots if it has none."""
    tokens = _tokens(batch)
    row_idx = np.arange(len(batch))
    if "node" in batch.schema.names:
        node = batch["node"].to_numpy().view(np.uint64)
    else:
        roots = splitmix64(np.arange(1, forest.n_trees + 1, dtype=np.uint64))
        node = np.tile(roots, len(row_idx))
        row_idx = np.repeat(row_idx, len(roots))
    for _ in range(levels):
        # A node id is the hash of its path. Its bits decide on forking and the sampled positions.
        is_fork = (node >> 32) < forest.fork_chance * 2**32
        second_position = (
            node[is_fork] + 1 + (node[is_fork] >> 8) % (SIGNATURE_LENGTH - 1)
        )
        position = np.concatenate([node, second_position]) % SIGNATURE_LENGTH
        node = np.concatenate([node, node[is_fork]])
        row_idx = np.concatenate([row_idx, row_idx[is_fork]])
        node = splitmix64(node + ((position << 16) | tokens[row_idx, position]))
    return {"node": node.view(np.int64), "doc_id": batch["doc_id"].take(row_idx)}


def _compare_all_pairs(fewest_equal: int, batch: pa.RecordBatch) -> Columns:
    """Connect similar signatures within each node, comparing rows at increasing offsets."""
    tokens = _tokens(batch)
    node = batch["node"].to_numpy()
    doc_ids, doc_idx = np.unique(batch["doc_id"].to_numpy(), return_inverse=True)
    root = np.arange(len(doc_ids))
    row_idx = np.arange(len(batch))
    offset = 0
    while len(row_idx):
        offset += 1
        row_idx = row_idx[row_idx + offset < len(batch)]
        row_idx = row_idx[node[row_idx] == node[row_idx + offset]]
        unmerged = row_idx[root[doc_idx[row_idx]] != root[doc_idx[row_idx + offset]]]
        matched = unmerged[
            (tokens[unmerged] == tokens[unmerged + offset]).sum(axis=1) >= fewest_equal
        ]
        root = connected_components(
            len(doc_ids), root[doc_idx[matched]], root[doc_idx[matched + offset]]
        )[root]
    return {"doc_id": doc_ids, "other": doc_ids[root]}


def _tokens(batch: pa.RecordBatch, column: str = "signature") -> np.ndarray:
    return Ragged.of_binary(batch[column], "<u2").values.reshape(-1, SIGNATURE_LENGTH)
