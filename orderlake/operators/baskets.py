"""Exact item co-occurrence metrics that avoid enumerating every pair in every basket.

A basket of n items yields n * n pairs, and one standing order can contain much of the catalogue,
so only small baskets are self-joined. Items that appear in exactly the same large baskets form
an equivalence class, and large baskets are processed at class level. A class's largest basket,
its anchor, is excluded from pairing: its contribution is derived from the basket size and one
membership lookup.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import lookup
from orderlake.sources.workspace import materialize

# Approximate number of items per salted join key, which spreads a large basket across tasks.
_TILE_SIZE = 512
_SMALL_BASKET_SIZE = 32
_STEPS_PER_CHECKPOINT = 4


def with_anchor_basket(members: DataFrame) -> DataFrame:
    """Deduplicate (``basket``, ``item``) rows and prepare them for the metrics below.

    Adds the basket's ``size``, the item's ``n_baskets`` and ``anchor``, its largest basket.
    """
    members = members.distinct()
    with_size = lookup(
        members, members.groupBy("basket").agg(F.count("*").alias("size")), "basket"
    )
    item_stats = with_size.groupBy("item").agg(
        F.count("*").alias("n_baskets"),
        F.max(F.struct("size", "basket")).alias("anchor"),
    )
    return materialize(lookup(with_size, item_stats, "item"))


def repeated_pairs(members: DataFrame) -> DataFrame:
    """Return item pairs ``a`` < ``b`` that share at least two baskets.

    Includes the basket counts ``n_both``, ``n_a`` and ``n_b``. A class pair is expanded into item
    pairs only if all of those pairs belong in the result.
    """
    classes, representatives = _equivalence_classes(members)
    item = F.struct("item", "n_baskets")
    sides = [
        classes.select(F.col("class").alias(f"class_{s}"), item.alias(s)) for s in "ab"
    ]
    large_pairs = lookup(
        _repeated_class_pairs(representatives), sides[0], "class_a", "inner"
    )
    large_pairs = lookup(large_pairs, sides[1], "class_b", "inner").where("a != b")
    large_pairs = large_pairs.withColumns(
        {"a": F.least("a", "b"), "b": F.greatest("a", "b")}
    )
    return (
        _pairs_in_small_baskets(members, classes, representatives)
        .selectExpr("a", "b", "n_small + n_large AS n_both")
        .union(large_pairs.select("a", "b", "n_large"))
        .where("n_both >= 2")
        .groupBy("a", "b")
        .agg(F.max("n_both").alias("n_both"))
        .select("a.item", "b.item", "n_both", "a.n_baskets", "b.n_baskets")
        .toDF("a", "b", "n_both", "n_a", "n_b")
    )


def neighbour_counts(members: DataFrame) -> DataFrame:
    """Count the other items that share a basket with each ``item``, as ``n_neighbours``."""
    classes, representatives = _equivalence_classes(members)
    small_only_pairs = _pairs_in_small_baskets(members, classes, representatives).where(
        "n_large = 0"
    )
    return (
        lookup(classes, _class_neighbour_counts(representatives), "class")
        .select("item", "n")
        .union(
            small_only_pairs.select(F.explode(F.array("a.item", "b.item")), F.lit(1))
        )
        .groupBy("item")
        .agg(F.sum("n").alias("n_neighbours"))
    )


def page_rank(members: DataFrame, steps: int, damping: float) -> DataFrame:
    """Compute a PageRank ``score`` per ``item``, weighting edges by the number of shared baskets.

    Item-to-item edges are never built. Each item contributes its score divided by its weighted
    degree to each of its baskets, then sums those baskets' totals. To cancel its own contribution,
    each item also has a synthetic private basket, whose total is subtracted once per real basket.
    """
    linked = _drop_singleton_baskets(members)
    item_weights = linked.groupBy("item").agg(
        F.sum(F.col("size") - 1).alias("weight"), (-F.count("*")).alias("times")
    )
    shared = linked.select(
        "item", "basket", F.lit(False).alias("private"), F.lit(1).alias("times")
    )
    private = item_weights.withColumns(
        {"basket": F.col("item"), "private": F.lit(True)}
    )
    memberships = materialize(shared.unionByName(private, allowMissingColumns=True))
    basket_key = ["basket", "private"]

    # Scores average 1 during iteration and are normalised to sum to 1 at the end.
    nodes = memberships.where("private")
    scores = nodes.select("item", "weight", F.lit(1.0).alias("score"))
    for step in range(1, steps + 1):
        contribs = scores.select(
            "item", (F.col("score") / F.col("weight")).alias("paid")
        )
        basket_totals = (
            lookup(memberships, contribs, "item")
            .groupBy(*basket_key)
            .agg(F.sum("paid").alias("sum"))
        )
        score = 1 - damping + damping * F.sum(F.col("sum") * F.col("times"))
        scores = (
            lookup(memberships, basket_totals, basket_key)
            .groupBy("item")
            .agg(F.max("weight").alias("weight"), score.alias("score"))
        )
        if step % _STEPS_PER_CHECKPOINT == 0 and step < steps:
            scores = materialize(scores)
    n_items = nodes.select(F.count("*")).scalar()
    return scores.select("item", (F.col("score") / n_items).alias("score"))


def frequent_itemsets(
    members: DataFrame, min_baskets: int, one_basket_in: int
) -> DataFrame:
    """Return ``items``, ``n_baskets`` and ``support`` for itemsets that meet both thresholds.

    ``members`` holds plain (``basket``, ``item``) rows. Infrequent items cannot be in a frequent
    itemset and are pruned first, so no basket's item array is longer than the number of distinct
    items in the result.
    """
    members = materialize(members.distinct())
    n_baskets = max(members.select("basket").distinct().count(), 1)
    min_count = max(min_baskets, math.ceil(n_baskets / one_basket_in))
    frequent_items = members.groupBy("item").count().where(F.col("count") >= min_count)
    transactions = materialize(
        lookup(members, frequent_items, "item")
        .groupBy("basket")
        .agg(F.collect_list(F.when(F.isnotnull("count"), F.col("item"))).alias("items"))
        .select("items")
    )
    # Subtract 0.5 so that floating-point rounding cannot shift the count threshold.
    fp_growth = FPGrowth(minSupport=min(1.0, (min_count - 0.5) / n_baskets))
    itemsets = fp_growth.fit(transactions).freqItemsets.withColumnRenamed(
        "freq", "n_baskets"
    )
    support = F.col("n_baskets") / n_baskets
    return itemsets.where(F.col("n_baskets") >= min_count).withColumn(
        "support", support
    )


def _equivalence_classes(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``class`` of each item in a large basket, and the representatives' memberships.

    A class is identified by its smallest item, the representative, whose ``weight`` is the class
    size. Basket sets are compared by a 128-bit hash.
    """
    large_members = members.where(F.col("size") > _SMALL_BASKET_SIZE)
    digest = F.struct(
        *[F.bit_xor(F.xxhash64(F.lit(n), "basket")).alias(f"h{n}") for n in (0, 1)]
    )
    items = large_members.groupBy("item", "n_baskets").agg(digest.alias("digest"))
    class_id = F.min("item").alias("class")
    class_size = F.count("*").alias("weight")
    classes = items.groupBy("digest").agg(class_id, class_size)
    items = materialize(lookup(items, classes, "digest").drop("digest"))
    representatives = items.where("item = class").select("item", "weight")
    return items, materialize(lookup(large_members, representatives, "item", "inner"))


def _pairs_in_small_baskets(
    members: DataFrame, classes: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return item pairs ``a`` < ``b`` that co-occur in a small basket.

    ``n_small`` and ``n_large`` count the small and large baskets that each pair shares.
    """
    small_members = members.where(F.col("size").between(2, _SMALL_BASKET_SIZE))
    small_members = lookup(small_members, classes.select("item", "class"), "item")
    item = F.struct("item", "n_baskets")
    sides = [
        small_members.select("basket", item, "class").toDF("basket", s, f"class_{s}")
        for s in "ab"
    ]
    class_cols = ["class_a", "class_b"]
    pairs = (
        sides[0]
        .join(sides[1], "basket")
        .where("a.item < b.item")
        .groupBy("a", "b", *class_cols)
    )
    pairs = materialize(pairs.agg(F.count("*").alias("n_small")))

    # Expand the large baskets of the less frequent class, then semi-join with those of the other.
    is_rarer = F.col("a.n_baskets") <= F.col("b.n_baskets")
    rarer_first = F.when(is_rarer, F.array(*class_cols)).otherwise(
        F.array(*class_cols[::-1])
    )
    pairs = pairs.withColumns(
        {name: rarer_first[i] for i, name in enumerate(class_cols)}
    )
    baskets_a, baskets_b = (
        representatives.select(F.col("item").alias(name), "basket")
        for name in class_cols
    )
    shared = lookup(pairs.select(*class_cols).distinct(), baskets_a, "class_a", "inner")
    shared = lookup(shared, baskets_b, ["class_b", "basket"], "left_semi").groupBy(
        *class_cols
    )
    return lookup(pairs, shared.agg(F.count("*").alias("n_large")), class_cols).fillna(
        0, "n_large"
    )


def _repeated_class_pairs(representatives: DataFrame) -> DataFrame:
    """Return pairs ``class_a`` <= ``class_b`` that share ``n_large`` >= 2 large baskets.

    The smallest basket such a pair shares is neither class's anchor, so joining the non-anchor
    memberships finds every pair. Only the smaller of the two anchors can contain both classes,
    which is checked with one lookup.
    """
    non_anchor = _non_anchor_members(representatives)
    a = F.col("a")
    b = F.col("b")
    item = F.struct("item", "anchor")
    by_pair = (
        _join_on_basket(non_anchor, non_anchor, item, item)
        .where(a["item"] <= b["item"])
        .groupBy("a", "b")
    )
    candidates = by_pair.count().withColumns(
        {
            "basket": F.least(a["anchor"], b["anchor"])["basket"],
            "item": F.when(a["anchor"] < b["anchor"], b["item"]).otherwise(a["item"]),
        }
    )
    memberships = representatives.select("basket", "item", F.lit(1).alias("in_anchor"))
    return (
        lookup(candidates, memberships, ["basket", "item"])
        .selectExpr("a.item", "b.item", "count + coalesce(in_anchor, 0)")
        .toDF("class_a", "class_b", "n_large")
        .where("n_large >= 2")
    )


def _class_neighbour_counts(representatives: DataFrame) -> DataFrame:
    """For each ``class``, count the neighbours ``n`` that each of its items has in large baskets.

    The anchor's contribution comes from its size. The second-largest basket's contribution is
    computed once for all classes with the same two largest baskets. Classes are joined pairwise
    only in their remaining baskets.
    """
    anchor = F.col("anchor.basket")

    def exclude_members(df: DataFrame, basket_col: str) -> DataFrame:
        memberships = representatives.select(F.col("basket").alias(basket_col), "item")
        return lookup(df, memberships, [basket_col, "item"], "left_anti")

    non_anchor = _non_anchor_members(representatives)
    top_baskets = non_anchor.groupBy("item", anchor.alias("first")).agg(
        F.max(F.struct("size", "basket"))["basket"].alias("second")
    )
    top_cols = ["first", "second"]
    second_members = representatives.selectExpr("basket AS second", "item", "weight")
    second_only = exclude_members(
        lookup(
            top_baskets.select(*top_cols).distinct(), second_members, "second", "inner"
        ),
        "first",
    )
    second_counts = second_only.groupBy(*top_cols).agg(F.sum("weight").alias("n"))
    second_counts_by_class = lookup(top_baskets, second_counts, top_cols, "inner")

    remaining = lookup(non_anchor, top_baskets, "item", "inner").where(
        "basket != second"
    )
    pairs = _join_on_basket(
        remaining,
        representatives,
        F.struct("item", *top_cols),
        F.struct("item", "weight"),
    )
    pairs = pairs.selectExpr("a.item AS host", "a.first", "a.second", "b.*").distinct()
    return (
        representatives.where(F.col("basket") == anchor)
        .selectExpr("item AS class", "size - 1 AS n")
        .union(second_counts_by_class.select("item", "n"))
        .union(
            exclude_members(exclude_members(pairs, "first"), "second").select(
                "host", "weight"
            )
        )
        .groupBy("class")
        .agg(F.sum("n").alias("n"))
    )


def _drop_singleton_baskets(members: DataFrame) -> DataFrame:
    return members.where(F.col("size") > 1)


def _non_anchor_members(members: DataFrame) -> DataFrame:
    return _drop_singleton_baskets(members).where(
        F.col("basket") != F.col("anchor.basket")
    )


def _join_on_basket(
    left: DataFrame, right: DataFrame, a: Column, b: Column
) -> DataFrame:
    """Pair ``a`` from ``left`` with ``b`` from ``right`` using a salted join on ``basket``."""
    n_salts = F.ceil(F.col("size") / _TILE_SIZE)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return lookup(
        left.select("basket", all_salts.alias("tile"), a.alias("a")),
        right.select(
            "basket", F.pmod(F.xxhash64("item"), n_salts).alias("tile"), b.alias("b")
        ),
        ["basket", "tile"],
        "inner",
    )
