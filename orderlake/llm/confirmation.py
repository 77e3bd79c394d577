"""Exact verification of candidate edges on full shingle sets, in tiles of bounded size.

A neighbourhood is a connected component of the candidate graph. Nearly all fit in a single tile,
which computes every pairwise intersection and emits a spanning forest of the verified edges.
Larger neighbourhoods are processed in four steps, without losing any candidate:

1. Prune sets that cannot match because too many of their shingles are unique in the neighbourhood.
2. Partition the rest into blocks and replicate the most representative set, the hub, to each.
   Sets connected to the hub form one component and need no further comparison with each other.
3. If many sets are left over, as with pages built from one template, group them into families by
   their rarest shingles. A family that fits in one tile contains all matches of these sets.
4. Compare only the remaining sets against all blocks. If many remain, as in a long chain or in
   several adjacent dense clusters, compare them only with the sets in their own tree leaves.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.corpus import checkpoint_to_parquet
from orderlake.llm.ragged import Ragged, run_start_mask, connected_components
from orderlake.llm.shingles import intersection_sizes
from orderlake.llm.tasks import Columns, map_groups, map_portions
from orderlake.operators.components import component_roots
from orderlake.operators.joins import lookup
from orderlake.sources.tables import union_all

# A set takes one slot in a block, plus one more per this many shingles.
_SHINGLES_PER_SLOT = 2048
# Above this many leftover blocks, finding families is cheaper than replicating sets per block.
_SMALL_LEFTOVER_BLOCKS = 8
# Above this many leftover blocks, replicating sets per leaf is cheaper than per block.
_MAX_LEFTOVER_BLOCKS = 64
_SHINGLE_KEY = ["neighbourhood", "shingle"]


def verify_candidates(
    members: DataFrame, leaves: DataFrame, threshold: float, block_sets: int
) -> DataFrame:
    """Return edges (``doc_id``, ``root``) that span the connected components of similar members.

    ``members`` has ``neighbourhood``, ``doc_id``, ``n_shingles`` and the hashed ``shingles``.
    ``leaves`` maps each ``doc_id`` to every leaf ``node`` that contains it.
    """
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    block_counts = _block_counts(members, block_sets, "n_blocks")
    multi_block = checkpoint_to_parquet(
        block_counts.where(F.col("n_blocks") > 1).select("neighbourhood")
    )
    edges = _compare(
        min_jaccard,
        _assign_tiles(lookup(members, multi_block, "neighbourhood", "left_anti")),
    )
    if multi_block.isEmpty():
        return edges

    sets = checkpoint_to_parquet(
        _prune_unmatchable_sets(
            lookup(members, multi_block, "neighbourhood", "left_semi"), min_jaccard
        )
    )
    hub_sort_key = F.struct(
        F.col("n_own") / F.col("n_shingles"), -F.col("n_shingles"), "doc_id"
    )
    hub = F.min_by("doc_id", hub_sort_key).alias("hub")
    sets = lookup(
        sets, _block_counts(sets, block_sets, "n_blocks", hub), "neighbourhood"
    )
    hubs = sets.where(F.col("doc_id") == F.col("hub"))
    hub_edges = checkpoint_to_parquet(
        _compare(
            min_jaccard,
            _assign_tiles(sets, _hash_block("n_blocks")),
            _assign_tiles(hubs, _all_blocks("n_blocks"), is_hub=True),
        )
    )

    sets = sets.where(F.col("n_blocks") > 1).select(*members.columns)
    sets = checkpoint_to_parquet(
        sets.join(hub_edges.select("doc_id", "reaches_hub").distinct(), "doc_id")
    )
    large_leftovers = _leftover_block_counts(sets, block_sets).where(
        F.col("n_left") > _SMALL_LEFTOVER_BLOCKS
    )
    if not large_leftovers.isEmpty():
        families = _assign_families(
            lookup(sets, large_leftovers, "neighbourhood", "left_semi"),
            min_jaccard,
            block_sets,
        )
        family_sets = sets.join(families, "doc_id").withColumn(
            "neighbourhood", F.col("family")
        )
        edges = edges.unionByName(_compare(min_jaccard, _assign_tiles(family_sets)))
        sets = checkpoint_to_parquet(
            sets.join(families.where("is_enclosed"), "doc_id", "left_anti")
        )
        sets = _split_oversized_neighbourhoods(sets, leaves, block_sets)
    return union_all(
        [edges, hub_edges, _compare_leftover_sets(sets, min_jaccard, block_sets)]
    )


def _assign_families(sets: DataFrame, least: Fraction, block_sets: int) -> DataFrame:
    """Return ``doc_id``, ``family`` and ``is_enclosed`` for the families that fit in one tile.

    Uses prefix filtering: a match lacks at most ``slack`` of a set's shingles, so it contains one
    of the ``slack`` + 1 rarest. If each of these occurs in few sets, all those sets join the
    family, and the set is enclosed, meaning it has no match outside the family.
    """
    postings = _explode_shingles(sets)
    rare_shingles = _shingle_frequencies(postings).where(F.col("holders") <= block_sets)
    rare_postings = checkpoint_to_parquet(
        lookup(postings, rare_shingles, _SHINGLE_KEY, "inner")
    )

    leftovers = (
        _with_slack(sets, least).where("NOT reaches_hub").select("doc_id", "slack")
    )
    doc_window = Window.partitionBy("doc_id")
    prefixes = checkpoint_to_parquet(
        rare_postings.join(leftovers, "doc_id")
        .withColumn("n_rare", F.count("*").over(doc_window))
        .withColumn(
            "rank",
            F.row_number().over(doc_window.orderBy("holders", "first", "shingle")),
        )
        .where("n_rare > slack AND rank <= slack + 1")
        .select("doc_id", *_SHINGLE_KEY)
    )

    edges = checkpoint_to_parquet(
        rare_postings.join(prefixes, _SHINGLE_KEY, "left_semi")
        .select("doc_id", "first")
        .distinct()
    )
    roots = component_roots(edges, "doc_id", "first").withColumnRenamed(
        "node", "doc_id"
    )
    enclosed = prefixes.select("doc_id", F.lit(True).alias("is_enclosed")).distinct()
    connected_sets = sets.select("doc_id", "n_shingles").join(
        edges, "doc_id", "left_semi"
    )
    families = connected_sets.join(roots, "doc_id", "left").join(
        enclosed, "doc_id", "left"
    )
    families = families.withColumn(
        "neighbourhood", F.coalesce("root", "doc_id")
    ).fillna(False, "is_enclosed")
    oversized = _block_counts(families, block_sets, "n_blocks").where(
        F.col("n_blocks") > 1
    )
    small_families = lookup(families, oversized, "neighbourhood", "left_anti")
    return checkpoint_to_parquet(
        small_families.select(
            "doc_id", F.col("neighbourhood").alias("family"), "is_enclosed"
        )
    )


def _split_oversized_neighbourhoods(
    sets: DataFrame, leaves: DataFrame, block_sets: int
) -> DataFrame:
    """Regroup the sets by tree leaf in neighbourhoods that have too many leftover blocks."""
    oversized = _leftover_block_counts(sets, block_sets).where(
        F.col("n_left") > _MAX_LEFTOVER_BLOCKS
    )
    if oversized.isEmpty():
        return sets
    leaf_sets = lookup(sets, oversized, "neighbourhood", "left_semi").join(
        leaves, "doc_id"
    )
    return lookup(sets, oversized, "neighbourhood", "left_anti").unionByName(
        leaf_sets.withColumn("neighbourhood", F.col("node")).select(*sets.columns)
    )


def _compare_leftover_sets(
    sets: DataFrame, least: Fraction, block_sets: int
) -> DataFrame:
    block_counts = _block_counts(sets, block_sets, "n_blocks")
    grid_sizes = checkpoint_to_parquet(
        block_counts.join(_leftover_block_counts(sets, block_sets), "neighbourhood")
    )
    sets = lookup(sets, grid_sizes, "neighbourhood", "inner")
    # A pair of leftover sets needs only one comparison, so leftovers probe only earlier blocks.
    own_block = _hash_block("n_left")
    probe_blocks = F.filter(
        _all_blocks("n_left"),
        lambda block: F.col("reaches_hub") | (block < own_block[0]),
    )
    return _compare(
        least,
        _assign_tiles(
            sets.where("NOT reaches_hub"), _all_blocks("n_blocks"), own_block
        ),
        _assign_tiles(sets, _hash_block("n_blocks"), probe_blocks),
    )


def _prune_unmatchable_sets(sets: DataFrame, least: Fraction) -> DataFrame:
    """Drop sets that cannot match, and add ``n_own``, the number of shingles unique to each set."""
    unique_counts = (
        _shingle_frequencies(_explode_shingles(sets))
        .where(F.col("holders") == 1)
        .groupBy(F.col("first").alias("doc_id"))
        .agg(F.count("*").alias("n_own"))
    )
    with_counts = lookup(_with_slack(sets, least), unique_counts, "doc_id").fillna(
        0, "n_own"
    )
    return with_counts.where(F.col("n_own") <= F.col("slack"))


def _with_slack(sets: DataFrame, least: Fraction) -> DataFrame:
    """Add ``slack``, the maximum number of a set's shingles that a matching set can lack.

    The bound assumes the best case: the match contains all the remaining shingles and is as small
    as any set in the neighbourhood.
    """
    num, denom = least.numerator, least.denominator
    min_sizes = sets.groupBy("neighbourhood").agg(F.min("n_shingles").alias("smallest"))
    subset_bound = F.col("n_shingles") * (denom - num) / denom
    min_size_bound = (F.col("n_shingles") * denom - F.col("smallest") * num) / (
        denom + num
    )
    slack = F.floor(F.least(subset_bound, min_size_bound))
    return lookup(sets, min_sizes, "neighbourhood").withColumn("slack", slack)


def _explode_shingles(sets: DataFrame) -> DataFrame:
    """Explode each set into one row per ``shingle``."""

    def explode_batch(batch: pa.RecordBatch) -> Columns:
        shingles = Ragged.of_binary(batch["shingles"], "<i8")
        key_cols = {
            name: batch[name].take(shingles.owners)
            for name in ("neighbourhood", "doc_id")
        }
        return key_cols | {"shingle": shingles.values}

    schema = "neighbourhood long, doc_id long, shingle long"
    return map_portions(sets, explode_batch, schema, "shingles")


def _shingle_frequencies(postings: DataFrame) -> DataFrame:
    """Return document frequency ``holders`` and min id ``first`` per neighbourhood and shingle."""
    min_doc_id = F.min("doc_id").alias("first")
    return postings.groupBy(_SHINGLE_KEY).agg(F.count("*").alias("holders"), min_doc_id)


def _block_counts(
    sets: DataFrame, block_sets: int, name: str, *extra_aggs: Column
) -> DataFrame:
    """Count the blocks each neighbourhood needs. A block always fits two sets of any size."""
    n_slots = F.sum(F.col("n_shingles") + _SHINGLES_PER_SLOT) / _SHINGLES_PER_SLOT
    n_blocks = F.least(F.ceil(n_slots / block_sets), F.ceil(F.count("*") / 2))
    return sets.groupBy("neighbourhood").agg(n_blocks.alias(name), *extra_aggs)


def _leftover_block_counts(sets: DataFrame, block_sets: int) -> DataFrame:
    return _block_counts(sets.where("NOT reaches_hub"), block_sets, "n_left")


def _hash_block(count_col: str) -> Column:
    return F.array(F.pmod(F.xxhash64("doc_id"), F.col(count_col)))


def _all_blocks(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)


def _assign_tiles(sets: DataFrame, *blocks: Column, is_hub: bool = False) -> DataFrame:
    """Replicate each set to one tile of its neighbourhood per combination of ``blocks``."""
    sets = sets.withColumn("tile", F.col("neighbourhood"))
    for block_ids in blocks:
        sets = sets.withColumn("block", F.explode(block_ids))
        sets = sets.withColumn("tile", F.xxhash64("tile", "block"))
    return sets.select("tile", "doc_id", "shingles", F.lit(is_hub).alias("is_hub"))


def _compare(least: Fraction, *tiled: DataFrame) -> DataFrame:
    schema = "doc_id long, root long, reaches_hub boolean"
    return map_groups(
        union_all(tiled), "tile", partial(_link_tiles, least), schema, "shingles"
    )


def _link_tiles(least: Fraction, batch: pa.RecordBatch) -> Columns:
    doc_ids, doc_idx = np.unique(batch["doc_id"].to_numpy(), return_inverse=True)
    tile_starts = np.flatnonzero(run_start_mask(batch["tile"].to_numpy())).tolist()
    edges = []
    for start, end in pairwise([*tile_starts, len(batch)]):
        sets = Ragged.of_binary(batch["shingles"][start:end], "<u8")
        intersection = intersection_sizes(sets)
        union = np.add.outer(sets.lengths, sets.lengths) - intersection
        edges.append(
            start
            + np.argwhere(intersection * least.denominator >= union * least.numerator)
        )
    root = connected_components(len(doc_ids), *doc_idx[np.concatenate(edges)].T)
    hubs = doc_idx[batch["is_hub"].to_numpy(zero_copy_only=False)]
    return {
        "doc_id": doc_ids,
        "root": doc_ids[root],
        "reaches_hub": np.isin(root, root[hubs]),
    }
