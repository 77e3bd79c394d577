"""Tests comparing the operators with brute-force implementations on data with one hot key."""

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from orderlake.operators import baskets, joins, ordered, sampling
from orderlake.operators.components import component_roots
from orderlake.operators.dedup import first_per_key, first_with_counts, last_per_key
from orderlake.operators.joins import left_join_many, lookup, prefilter_by_join_keys
from orderlake.operators.quantiles import medians, percentiles
from tests.comparing import Result, assert_same_rows
from tests.conftest import configured
from tests.made_up import NAN

pytestmark = pytest.mark.usefixtures("scattered")

# Lower the AQE thresholds so that test-sized partitions are detected as skewed.
TINY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
}


@pytest.fixture(scope="module")
def groups() -> dict:
    """Return a mapping from each group key to its values in row order."""
    rng, values = random.Random(1), defaultdict(list)
    for _ in range(300):
        group = rng.choice(["hot"] * 12 + [None, "", "a", "z", str(rng.random())])
        values[group].append(rng.randint(-9, 9))
    return values


@pytest.fixture
def grouped(spark, groups):
    rows = [
        (g, position, v)
        for g, values in groups.items()
        for position, v in enumerate(values)
    ]
    random.Random(2).shuffle(rows)
    with configured(spark, {"spark.sql.shuffle.partitions": "7"}):
        yield spark.createDataFrame(rows, "g string, place int, v int")


def skewed_df(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, 60_000, 1, 8).select(
        key.alias("key"), F.expr("md5(string(id)) AS text")
    )


def test_range_partitioning_splits_skewed_group(grouped):
    partition_sizes = (
        ordered._range_partition(grouped, ["place"], ["g"])
        .groupBy("_slice")
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 300 / 4


def test_each_range_partition_runs_in_separate_task(grouped):
    result_df = ordered.with_previous(grouped, ["v"], ["place"], ["g"])
    rows_per_task = Counter(
        task
        for task, _ in result_df.select(F.spark_partition_id(), "previous").collect()
    )
    assert len(rows_per_task) == 7
    assert max(rows_per_task.values()) < 300 / 5


def test_running_sums(grouped, groups):
    result_df = ordered.with_running_sums(
        grouped, {"sum": F.col("v")}, ["place"], ["g"]
    )
    assert_same_rows(
        result_df.select("g", "place", "sum", "sum_overall"),
        [
            (g, *step, sum(vs))
            for g, vs in groups.items()
            for step in enumerate(accumulate(vs))
        ],
    )


def test_running_maxima(grouped, groups):
    result_df = ordered.with_running_maxima(
        grouped, {"max": F.expr("v * place")}, ["place"], ["g"]
    )
    expected = [
        (g, *step)
        for g, values in groups.items()
        for step in enumerate(
            accumulate((v * position for position, v in enumerate(values)), max)
        )
    ]
    assert_same_rows(result_df.select("g", "place", "max"), expected)


def test_previous_rows(grouped, groups):
    result_df = ordered.with_previous(grouped, ["v"], ["place"], ["g"])
    assert_same_rows(
        result_df.select("g", "place", "previous.v"),
        [
            (g, *step)
            for g, values in groups.items()
            for step in enumerate([None, *values[:-1]])
        ],
    )


def test_row_numbers_follow_descending_order(spark):
    numbered_df = ordered.with_row_numbers(spark.range(100), "n", [F.desc("id")])
    assert_same_rows(numbered_df, [(value, 100 - value) for value in range(100)])


def test_medians_and_percentiles(grouped, groups):
    assert_same_rows(
        medians(grouped, ["g"], "v"),
        [
            (g, len(values), float(statistics.median(values)))
            for g, values in groups.items()
        ],
    )
    percents = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    assert_same_rows(
        percentiles(grouped, ["g"], "v", percents),
        [
            (
                g,
                len(vs),
                *[
                    sorted(vs)[math.ceil(len(vs) * p / 100) - 1]
                    for p in percents.values()
                ],
            )
            for g, vs in groups.items()
        ],
    )


def test_dedup_preserves_entire_rows_including_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1, None), ("a", 2, 5.0), (None, 1, NAN), (None, 1, NAN), (None, 3, NAN)],
        "key string, at int, value double",
    )
    assert_same_rows(first_per_key(df, ["key"], "at"), [("a", 1, None), (None, 1, NAN)])
    assert_same_rows(last_per_key(df, ["key"], "at"), [("a", 2, 5.0), (None, 3, NAN)])

    deduped_df = first_with_counts(df, ["key"], "at")
    assert_same_rows(deduped_df, [("a", None, 1, 1, 2), (None, NAN, 1, 2, 1)])
    second_pass_df = first_with_counts(deduped_df.select(*df.columns), ["key"], "at")
    assert_same_rows(second_pass_df, [("a", None, 1, 0, 1), (None, NAN, 1, 0, 1)])


def test_lookup_uses_skew_join_between_dedup_and_aggregation_on_same_key(spark):
    df = skewed_df(spark)
    lookup_df = first_per_key(
        spark.range(60_000).selectExpr("id AS key", "id AS at"), ["key"], "at"
    )

    def summarize(joined_df) -> Result:
        n_matched = F.count(F.concat("text", "at"))
        summary_df = joined_df.groupBy("key").agg(n_matched.alias("n"), F.max("text"))
        return Result.of(summary_df.where("n > 1"))

    with configured(spark, TINY_PARTITIONS_CONF):
        baseline = summarize(df.join(lookup_df, "key", "left"))
        result = summarize(lookup(df, lookup_df, "key"))
    assert "skew=true" not in baseline.plan
    assert "skew=true" in result.plan
    assert result.rows == baseline.rows


def test_left_join_many_handles_right_side_skew(spark):
    left_df = spark.range(-2, 60_000).selectExpr("nullif(id, -2) AS key")
    with configured(spark, TINY_PARTITIONS_CONF):
        result = Result.of(left_join_many(left_df, skewed_df(spark), ["key"]))
        assert Counter(result.rows) == Counter(
            left_df.join(skewed_df(spark), "key", "left").collect()
        )
    assert "skew=true" in result.plan


def test_prefilter_respects_broadcast_key_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "_MOST_BROADCAST_KEYS", 3)
    df = spark.range(100)
    filtered = Result.of(prefilter_by_join_keys(df, spark.range(3), "id"))
    assert sorted(filtered.column("id")) == [0, 1, 2]
    assert "hashpartitioning" not in filtered.plan
    assert prefilter_by_join_keys(df, spark.range(4), "id") is df


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="bigint with int"):
        lookup(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


def test_sample_draws_duplicates_independently_and_ignores_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(sampling, "_COPIES_PER_TASK", 300)
    df = spark.range(3000).select(
        F.when(F.col("id") >= 1000, F.col("id")).alias("value")
    )
    sample = sampling.shuffled_sample(df, 600, "place").collect()
    assert [position for position, _ in sample] == list(range(1, 601))
    value_counts = Counter(value for _, value in sample)
    assert 160 < value_counts.pop(None) < 240
    assert set(value_counts.values()) == {1}
    assert sampling.shuffled_sample(df.repartition(5), 600, "place").collect() == sample
    assert_same_rows(
        sampling.shuffled_sample(df, 5000, "place").drop("place"), df.collect()
    )


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(100), 100)
    star = [(150, node) for node in range(100, 200)]
    cycle = [(200, 201), (201, 202), (202, 200), (202, 200)]
    edges_df = spark.createDataFrame(
        [*pairwise(chain), *star, *cycle, (300, 300)], "a int, b int"
    )
    assert_same_rows(
        component_roots(edges_df, "a", "b"),
        [(n, n - n % 100) for n in range(203) if n % 100],
    )


def test_basket_metrics_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(baskets, "_TILE_SIZE", 4)
    rng = random.Random(4)
    sizes = [40, 40, 38, 35, 33, 25, *[rng.randint(1, 4) for _ in range(60)]]
    # Basket and item IDs overlap on purpose; the operators must not conflate them.
    ids = list(map(str, range(70)))
    basket_items = {ids[n]: rng.sample(ids, size) for n, size in enumerate(sizes)}
    rows = [(basket, item) for basket, items in basket_items.items() for item in items]
    basket_items_df = baskets.with_anchor_basket(
        spark.createDataFrame(rows + rows[:9], "basket string, item string")
    )

    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair
        for items in basket_items.values()
        for pair in combinations(sorted(items), 2)
    )
    adjacency = defaultdict(dict)
    for (a, b), weight in pair_counts.items():
        adjacency[a][b] = adjacency[b][a] = weight
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(3):
        contributions = {
            item: score / sum(adjacency[item].values())
            for item, score in scores.items()
        }
        scores = {
            item: 0.15 / len(adjacency)
            + 0.85
            * sum(contributions[neighbour] * n for neighbour, n in neighbours.items())
            for item, neighbours in adjacency.items()
        }

    assert_same_rows(
        baskets.repeated_pairs(basket_items_df),
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= 2
        ],
    )
    assert_same_rows(
        baskets.neighbour_counts(basket_items_df),
        [(item, len(neighbours)) for item, neighbours in adjacency.items()],
    )
    assert_same_rows(baskets.page_rank(basket_items_df, 3, 0.85), scores.items())


def test_large_basket_avoids_pair_explosion(spark):
    large_df = spark.range(100_000).selectExpr(
        "'giant' AS basket", "string(id) AS item"
    )
    small_df = spark.range(2).selectExpr("'small' AS basket", "string(id) AS item")
    basket_items_df = baskets.with_anchor_basket(large_df.unionByName(small_df))
    assert_same_rows(baskets.repeated_pairs(basket_items_df), [("0", "1", 2, 2, 2)])
    counts_df = (
        baskets.neighbour_counts(basket_items_df).groupBy("n_neighbours").count()
    )
    assert_same_rows(counts_df, [(99_999, 100_000)])


def test_neighbour_counts_avoid_pair_explosion_for_two_large_overlapping_baskets(spark):
    first_df = spark.range(100_000).selectExpr("'one' AS basket", "id AS item")
    second_df = spark.range(60_000, 150_000).selectExpr(
        "'other' AS basket", "id AS item"
    )
    counts_df = baskets.neighbour_counts(
        baskets.with_anchor_basket(first_df.unionByName(second_df))
    )
    assert_same_rows(
        counts_df.groupBy("n_neighbours").count(),
        [(99_999, 60_000), (149_999, 40_000), (89_999, 50_000)],
    )


def test_neighbour_counts_avoid_pair_explosion_for_four_large_overlapping_baskets(
    spark,
):
    # Item n is in basket b if n & b is nonzero, so every combination of the four baskets occurs.
    items_df = spark.range(160_000).selectExpr(
        "id AS item", "explode(array(1, 2, 4, 8)) AS basket"
    )
    counts_df = baskets.neighbour_counts(
        baskets.with_anchor_basket(items_df.where("item & basket > 0"))
    )
    assert_same_rows(
        counts_df.groupBy("n_neighbours").count(),
        [(79_999, 40_000), (119_999, 60_000), (139_999, 40_000), (149_999, 10_000)],
    )


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(5)
    basket_items = [
        sorted(rng.sample(range(7), rng.randint(1, 5))) for _ in range(60)
    ] + [[98, 99]]
    rows = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    basket_items_df = spark.createDataFrame(rows + rows[:9], "basket int, item int")
    subset_counts = Counter(
        s for items in basket_items for n in range(1, 6) for s in combinations(items, n)
    )
    itemsets_df = baskets.frequent_itemsets(
        basket_items_df, min_baskets=2, one_basket_in=15
    )
    assert_same_rows(
        itemsets_df.select(F.sort_array("items"), "n_baskets", "support"),
        [
            (list(items), n, n / len(basket_items))
            for items, n in subset_counts.items()
            if n >= 5
        ],
    )
