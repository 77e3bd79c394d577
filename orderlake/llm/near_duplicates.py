"""Near-duplicate detection based on word shingles.

Documents with identical shingle sets are deduplicated before any comparison. Chosen Path trees
over MinHash signatures then generate candidate edges, which are verified against the full sets.
The duplicate groups are the connected components. No step enumerates all pairs in a group.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from orderlake.llm.chosen_path import Forest, find_candidate_edges, assign_leaves
from orderlake.llm.confirmation import verify_candidates
from orderlake.llm.corpus import (
    broadcast_if_small,
    checkpoint_to_parquet,
    unpack_doc,
    text_or_empty,
)
from orderlake.llm.shingles import shingle_sets, minhash_signatures
from orderlake.llm.tasks import Columns, map_portions
from orderlake.operators.components import component_roots
from orderlake.operators.dedup import first_per_key
from orderlake.operators.joins import lookup, prefilter_by_join_keys

_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, digest binary, signature binary"
)
_MEMBER_SCHEMA = "neighbourhood long, doc_id long, n_shingles long, shingles binary"


def with_duplicate_groups(
    docs: DataFrame,
    forest: Forest = Forest(0.8),
    shingle_words: int = 5,
    block_sets: int = 512,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to every document.

    Two documents share an edge if the Jaccard similarity of their sets (see ``shingle_sets``) is
    greater than or equal to ``forest.threshold``. ``component_id`` is the smallest ID in the
    connected component, and the document with that ID is ``kept``. A text that is null or has no
    words has no edges. ``block_sets`` is the maximum number of sets per verification block.

    Rows that share an ID are treated as one document, using the text with the smallest hash. A row
    with a null ID is not compared: it is kept, with null in the other two columns.
    """
    groups = _cluster_documents(docs, forest, shingle_words, block_sets)
    keyed_docs = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long"))
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return unpack_doc(
        lookup(keyed_docs, groups, "doc_id").select(
            "doc", "n_shingles", "component_id", is_kept
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: Forest = Forest(0.8),
    shingle_words: int = 5,
    block_sets: int = 512,
) -> DataFrame:
    """Return one unchanged row per ``with_duplicate_groups`` group, plus all rows with a null ID.

    If several rows share the retained ID, the one whose text was compared is kept; a hash of
    the other columns breaks ties.
    """
    groups = _cluster_documents(docs, forest, shingle_words, block_sets)
    flagged = groups.withColumn("is_kept", F.col("doc_id") == F.col("component_id"))
    duplicate_ids = checkpoint_to_parquet(
        flagged.where("NOT is_kept OR n_rows > 1").select("doc_id", "is_kept")
    )
    metadata_json = F.to_json(F.struct("*").dropFields("text"))
    keyed_docs = docs.select(
        F.struct("*").alias("doc"),
        F.col("doc_id").cast("long"),
        F.struct(F.xxhash64(text_or_empty()), F.xxhash64(metadata_json)).alias("rank"),
    )
    deduplicated = lookup(
        keyed_docs, broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
    if not (repeated_ids := duplicate_ids.where("is_kept")).isEmpty():
        repeated_rows = lookup(keyed_docs, repeated_ids, "doc_id", "left_semi")
        deduplicated = deduplicated.unionByName(
            first_per_key(repeated_rows, ["doc_id"], "rank")
        )
    return deduplicated.select("doc.*")


def _cluster_documents(
    docs: DataFrame, forest: Forest, width: int, block_sets: int
) -> DataFrame:
    """Return ``n_rows``, ``n_shingles`` and ``component_id`` for each ``doc_id``."""
    texts = docs.where(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        "text",
    )
    sketch = F.struct("text_hash", "n_shingles", "digest", "signature")
    sketches = checkpoint_to_parquet(
        map_portions(
            texts, partial(_compute_sketches, width), _SKETCH_SCHEMA, "text", 1 << 18
        )
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_rows"), F.min(sketch).alias("sketch"))
        .select("doc_id", "n_rows", "sketch.*")
    )
    unique_sets = checkpoint_to_parquet(
        first_per_key(sketches.where(F.col("n_shingles") > 0), ["digest"], "doc_id")
    )

    signatures = unique_sets.select("doc_id", "signature")
    leaves = assign_leaves(signatures, forest)
    candidates = find_candidate_edges(leaves, signatures, forest)
    members = _candidate_shingle_sets(
        component_roots(candidates, "doc_id", "other"), unique_sets, texts, width
    )
    verified_edges = verify_candidates(members, leaves, forest.threshold, block_sets)
    roots = component_roots(verified_edges, "doc_id", "root").withColumnRenamed(
        "node", "doc_id"
    )

    component_id = F.coalesce("root", "doc_id").alias("id")
    component_by_digest = lookup(unique_sets, roots, "doc_id").select(
        "digest", component_id
    )
    return lookup(sketches, component_by_digest, "digest").select(
        "doc_id",
        "n_rows",
        "n_shingles",
        F.coalesce("id", "doc_id").alias("component_id"),
    )


def _candidate_shingle_sets(
    roots: DataFrame, unique_sets: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Compute shingle sets only for the documents that have a candidate edge."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingles = shingle_sets(batch["text"], width)
        ids = {name: batch[name] for name in ("neighbourhood", "doc_id")}
        return ids | {"n_shingles": shingles.lengths, "shingles": shingles.to_binary()}

    endpoints = F.explode(F.array("node", "root")).alias("doc_id")
    candidates = roots.select(
        endpoints, F.col("root").alias("neighbourhood")
    ).distinct()
    candidates = checkpoint_to_parquet(
        candidates.join(unique_sets.select("doc_id", "text_hash"), "doc_id")
    )
    keys = ["doc_id", "text_hash"]
    candidate_texts = (
        prefilter_by_join_keys(texts, candidates, "doc_id")
        .dropDuplicates(keys)
        .join(candidates, keys)
    )
    return checkpoint_to_parquet(
        map_portions(candidate_texts, shingle_batch, _MEMBER_SCHEMA, "text")
    )


def _compute_sketches(width: int, batch: pa.RecordBatch) -> Columns:
    sets = shingle_sets(batch["text"], width)
    return {
        "doc_id": batch["doc_id"],
        "text_hash": batch["text_hash"],
        "n_shingles": sets.lengths,
        "digest": [
            xxh3_128_digest(shingles)
            for shingles in np.split(sets.values, sets.offsets[1:-1])
        ],
        "signature": [signature.tobytes() for signature in minhash_signatures(sets)],
    }
