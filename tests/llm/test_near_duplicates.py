import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import chosen_path, confirmation
from orderlake.llm.chosen_path import Forest, find_candidate_edges, assign_leaves
from orderlake.llm.near_duplicates import drop_near_duplicates, with_duplicate_groups
from orderlake.llm.queries import near_duplicate_groups
from orderlake.llm.ragged import connected_components
from orderlake.llm.shingles import intersection_sizes, shingle_sets, minhash_signatures
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_texts,
)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_near_duplicates(
    texts: dict[int, str], threshold_pct: int
) -> list[tuple]:
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    group_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                doc_id: low if root == high else root
                for doc_id, root in group_ids.items()
            }
    return [
        (doc_id, len(sets[doc_id]), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id in texts
    ]


def make_numbered_words(prefix: str, start: int, n_shingles: int) -> str:
    return " ".join(f"{prefix}w{i}" for i in range(start, start + n_shingles + 4))


def apply_random_edits(
    text: str, n_edits: int, rng: random.Random, choices: int = 10**6
) -> str:
    words = text.split()
    for i in rng.sample(range(0, len(words), 7), n_edits):
        words[i] = f"edit{rng.randrange(choices)}"
    return " ".join(words)


def make_templated_text(page: int, n_unique_words: int) -> str:
    unique_words = (f"page{page}w{i}" for i in range(n_unique_words))
    return " ".join([make_numbered_words("template", 0, 100), *unique_words])


@pytest.fixture
def copies(monkeypatch) -> list[int]:
    """Record how many shingle sets each verification step sends to its comparison tiles."""
    set_counts = []
    original_compare = confirmation._compare

    def compare_spy(threshold, *tiled_dfs):
        set_counts.append(sum(df.count() for df in tiled_dfs))
        return original_compare(threshold, *tiled_dfs)

    monkeypatch.setattr(confirmation, "_compare", compare_spy)
    return set_counts


@pytest.fixture
def split_rows(monkeypatch) -> list[int]:
    """Record the output row count of each pass that splits large nodes."""
    row_counts = []
    original_map_portions = chosen_path.map_portions

    def map_portions_spy(df, *args):
        mapped_df = original_map_portions(df, *args)
        if "node" in df.columns:
            row_counts.append(mapped_df.count())
        return mapped_df

    monkeypatch.setattr(chosen_path, "map_portions", map_portions_spy)
    return row_counts


def test_groups_match_brute_force(spark, corpus_dir):
    expected = brute_force_near_duplicates(read_texts(corpus_dir), 85)
    assert_same_rows(near_duplicate_groups(spark, corpus_dir), expected)


def test_clusters_and_chains_exceeding_node_and_block_sizes_stay_connected(
    spark, scattered
):
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text(1, 150), rng.randrange(7), rng)
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(generate_text(2, 100), rng.randrange(2, 5), rng, choices=1)
        for _ in range(150)
    ]
    texts += [make_numbered_words("chain", 6 * step, 100) for step in range(40)]
    texts += [generate_text(3)] * 100
    rng.shuffle(texts)
    docs_df = make_documents_df(spark, enumerate(texts))
    grouped_df = with_duplicate_groups(
        docs_df, Forest(0.85, small_node=4), block_sets=16
    )
    expected = brute_force_near_duplicates(dict(enumerate(texts)), 85)
    assert_same_rows(grouped_df.drop("text", "lang", "source"), expected)


def test_templated_pages_are_compared_only_with_their_own_versions(spark, copies):
    # Different pages share 100 of 130 shingles (below the threshold); versions of a page share 114 of 116.
    rows = [(i, f"{make_templated_text(i // 2, 14)} version{i}") for i in range(600)]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows), block_sets=16
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(
        range(0, len(rows), 2)
    )
    assert sum(copies) < 3 * len(rows)


def test_verification_matches_brute_force_for_mixed_size_clusters_and_singletons(
    spark, scattered
):
    rng = random.Random(0)
    texts = [
        apply_random_edits(
            make_templated_text(page, rng.randrange(4, 30)),
            rng.randrange(3),
            rng,
            choices=1,
        )
        for page in range(70)
        for _ in range(rng.choice([1, 2, 2, 3, 5, 12]))
    ]
    rng.shuffle(texts)
    sets = shingle_sets(pa.array(texts), 5)
    id_columns = {"doc_id": range(len(texts)), "neighbourhood": [0] * len(texts)}
    members_df = spark.createDataFrame(
        pa.table(
            id_columns | {"n_shingles": sets.lengths, "shingles": sets.to_binary()}
        )
    )
    single_leaf_df = members_df.selectExpr("doc_id", "neighbourhood AS node")
    edges = np.array(
        confirmation.verify_candidates(members_df, single_leaf_df, 0.85, 8).collect()
    )
    expected = [
        group_id
        for _, _, group_id, _ in brute_force_near_duplicates(dict(enumerate(texts)), 85)
    ]
    assert (
        connected_components(len(texts), edges[:, 0], edges[:, 1]).tolist() == expected
    )


def test_long_chain_with_below_threshold_pairs_is_verified_per_leaf(spark, copies):
    # Adjacent texts share 90 of 100 shingles, but every tenth pair shares only 88 (below the threshold).
    rows = [
        (i, make_numbered_words("chain", 10 * i + 2 * (i // 10), 100))
        for i in range(1500)
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows), block_sets=8)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(
        range(0, len(rows), 10)
    )
    assert sum(copies) < 150 * len(rows)


def test_similarity_threshold_is_exact_and_inclusive(spark):
    rows = [(i, make_numbered_words(f"t{i}", 0, 100)) for i in range(600)]
    rows += [
        (1000 + i, make_numbered_words(f"t{i}", 0, 80 - i % 2)) for i in range(600)
    ]
    retained_ids = {
        row.doc_id
        for row in drop_near_duplicates(make_documents_df(spark, rows)).collect()
    }
    assert retained_ids == {*range(600), *range(1001, 1600, 2)}


def test_keeps_compared_text_when_different_texts_share_doc_id(spark):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(2)),
        (2, generate_text(1)),
        (3, generate_text(2)),
    ]
    deduplicated_rows = drop_near_duplicates(make_documents_df(spark, rows)).collect()
    assert sorted(row.text for row in deduplicated_rows) == sorted(
        [generate_text(1), generate_text(2)]
    )


def test_candidate_edges_scale_linearly_with_cluster_size(spark):
    rng, cluster_size = random.Random(0), 3000
    texts = pa.array(
        [apply_random_edits(generate_text(1), 1, rng) for _ in range(cluster_size)]
    )
    signatures = [
        signature.tobytes() for signature in minhash_signatures(shingle_sets(texts, 5))
    ]
    signatures_df = spark.createDataFrame(
        pa.table({"doc_id": range(cluster_size), "signature": signatures})
    )
    forest = Forest(0.85)
    assert (
        find_candidate_edges(
            assign_leaves(signatures_df, forest), signatures_df, forest
        )
        .distinct()
        .count()
        < 30 * cluster_size
    )


def test_dense_cluster_limits_replication_and_keeps_peripheral_edges(spark, split_rows):
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text(1, 300), rng.randrange(1, 4), rng)
        for _ in range(300)
    ]
    peripheral_texts = [
        apply_random_edits(generate_text(1, 300), rng.randrange(4, 25), rng)
        for _ in range(30)
    ]
    texts += [
        *peripheral_texts,
        *(apply_random_edits(text, 2, rng) for text in peripheral_texts),
    ]
    rng.shuffle(texts)
    grouped_df = with_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), Forest(0.85)
    )
    expected = brute_force_near_duplicates(dict(enumerate(texts)), 85)
    assert_same_rows(grouped_df.drop("text", "lang", "source"), expected)
    assert sum(split_rows) < 20 * len(texts)


def test_deduplicates_groups_above_small_node_limit_without_splitting(
    spark, split_rows
):
    rng = random.Random(0)
    rows = [
        (i, apply_random_edits(generate_text(i % 2, 300), 1, rng)) for i in range(400)
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 1]
    assert split_rows == [0]


def test_intersection_sizes_are_exact_for_rare_and_common_shingles():
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(generate_text(1), 5, rng, choices=2) for _ in range(30)),
    ]
    expected = [[len(shingles(a) & shingles(b)) for b in texts] for a in texts]
    assert np.array_equal(
        intersection_sizes(shingle_sets(pa.array(texts), 5)), np.triu(expected, 1)
    )


def test_higher_recall_requires_more_trees_and_fewer_matching_tokens():
    low_recall = Forest(0.8, recall=0.9)
    high_recall = Forest(0.8, recall=0.999999)
    assert (
        low_recall.n_trees < high_recall.n_trees
        and low_recall.fewest_equal_tokens > high_recall.fewest_equal_tokens
    )
    assert (Forest(1.0).n_trees, Forest(1.0).fewest_equal_tokens) == (1, 128)
    with pytest.raises(ValueError, match="threshold"):
        Forest(0.3)
