"""Customer segmentation and product recommendations."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.money import safe_divide
from orderlake.functions.text import is_non_empty, or_unknown
from orderlake.functions.times import is_before
from orderlake.operators.joins import lookup
from orderlake.operators.ordered import with_running_sums
from orderlake.plans.reports.customers import compute_rfm_metrics, with_order_spend
from orderlake.sources.workspace import materialize
from orderlake.warehouse.staged import Staged

# The ``shelf`` column holds the ranking scope: a seller, a category, or this for all products.
_GLOBAL_SCOPE = ""
_CUSTOMER_SCOPE_KEY = ("customer_id", "shelf")
# Lower bound on the weights of both purchase history and global popularity.
_MIN_WEIGHT = 0.01


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster accounts with k-means on log-transformed, standardised RFM metrics."""
    orders = with_order_spend(Staged(spark, data_dir)).where(
        is_non_empty("customer_id")
    )
    accounts = compute_rfm_metrics(orders, "customer_id")
    log_rfm = [
        F.log1p(F.greatest(c, F.lit(0)))
        for c in ("recency_days", "frequency", "monetary")
    ]
    stats = accounts.agg(
        *[F.struct(F.avg(col), F.stddev_pop(col)) for col in log_rfm]
    ).first()
    scaled = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_rfm, stats, strict=True)
        if stddev
    ]
    if not scaled:
        return accounts.withColumn("segment", F.lit(0))
    features = accounts.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(
        k=segments, predictionCol="segment", seed=0, maxIter=50, tol=0.01
    ).fit(features)
    return model.transform(features).drop("features")


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2024, 11, 1),
    top: int = 5,
) -> DataFrame:
    """Recommend the top unpurchased products per customer by seller affinity and popularity.

    Affinity is a product's share of its seller's sales times the customer's purchase count with
    that seller. Popularity is its share of all sales. The two are weighted by observed seller
    loyalty. A seller's products rank in the same order for every customer, so scoring only the
    highest-ranked unpurchased products, globally and for each of the customer's sellers, gives
    the exact top N.
    """
    purchases = _get_distinct_purchases(Staged(spark, data_dir), train_before)
    rankings = _rank_products_by_scope(
        _count_buyers_with_top_seller(purchases), "seller"
    )
    ranked_purchases = lookup(purchases, rankings, "product_id", "inner")
    purchase_counts = materialize(
        ranked_purchases.groupBy(*_CUSTOMER_SCOPE_KEY).agg(
            F.count("*").alias("n_bought")
        )
    )
    candidate_ranks = _get_top_unpurchased_ranks(ranked_purchases, purchase_counts, top)

    loyalty_weight = _compute_seller_lift(purchase_counts, rankings)
    popularity = F.col("n_buyers") / purchases.select(F.count("*")).scalar()
    affinity = F.when(
        F.col("shelf") != _GLOBAL_SCOPE, F.col("n_bought") * F.col("shelf_share")
    )
    score = loyalty_weight * affinity.otherwise(0) + (1 - loyalty_weight) * popularity
    return _select_top_candidates(
        lookup(candidate_ranks, rankings, ["shelf", "place"], "inner"), score, top
    )


def category_recommendations(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2024, 11, 1),
    top: int = 5,
) -> DataFrame:
    """Recommend the top unpurchased products per customer by category affinity and popularity.

    The score is a product's share of its category's sales times the customer's purchase count in
    that category, plus its share of all sales. The best candidate from the customer's
    most-purchased categories is boosted to rank first.
    """
    purchases = _get_distinct_purchases(Staged(spark, data_dir), train_before)
    category = F.nullif("product_category_name", F.lit("")).alias("category")
    categories = (
        Staged(spark, data_dir, train_before)
        .latest_products()
        .select("product_id", category)
    )
    products = purchases.groupBy("product_id").agg(F.count("*").alias("n_buyers"))
    rankings = _rank_products_by_scope(
        products.join(categories, "product_id", "left"), "category"
    )
    ranked_purchases = lookup(purchases, rankings, "product_id", "inner")
    purchase_counts = materialize(
        ranked_purchases.groupBy(*_CUSTOMER_SCOPE_KEY).agg(
            F.count("*").alias("n_bought")
        )
    )

    n_bought = F.col("n_bought")
    in_category = F.col("shelf") != _GLOBAL_SCOPE
    max_counts = purchase_counts.groupBy("customer_id").agg(
        F.max(F.when(in_category, n_bought)).alias("most")
    )
    popularity = F.col("n_buyers") / purchases.select(F.count("*")).scalar()
    base_score = (
        F.when(in_category, n_bought * F.col("shelf_share")).otherwise(0) + popularity
    )
    boost_key = F.when(
        in_category & (n_bought == F.col("most")), F.struct(base_score, "product_id")
    )
    is_boosted = boost_key == F.max(boost_key).over(Window.partitionBy("customer_id"))
    candidates = lookup(
        _get_top_unpurchased_ranks(ranked_purchases, purchase_counts, top),
        rankings,
        ["shelf", "place"],
        "inner",
    )
    candidate_rank = F.row_number().over(
        Window.partitionBy(*_CUSTOMER_SCOPE_KEY).orderBy("place")
    )
    candidates = (
        candidates.withColumn("turn", candidate_rank)
        .where(F.col("turn") <= top)
        .join(max_counts, "customer_id")
    )
    boosted = candidates.withColumn(
        "lift", F.when(is_boosted, n_bought + 1).otherwise(0)
    )
    return _select_top_candidates(boosted, base_score + F.col("lift"), top, "category")


def _get_distinct_purchases(staged: Staged, cutoff: date) -> DataFrame:
    """Return distinct customer-product purchases before ``cutoff``, with one seller for each."""
    return materialize(
        staged.sold_items()
        .where(is_non_empty("customer_id") & is_non_empty("product_id"))
        .where(is_before("purchase_ts", cutoff))
        .groupBy("customer_id", "product_id")
        .agg(F.min(or_unknown("seller_id")).alias("seller"))
    )


def _select_top_candidates(
    candidates: DataFrame, score: Column, top: int, *extra_columns: str
) -> DataFrame:
    by_score = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return (
        candidates.withColumn("score", score)
        .groupBy("customer_id", "product_id", *extra_columns)
        .agg(F.max("score").alias("score"))
        .withColumn("rank_no", F.row_number().over(by_score))
        .where(F.col("rank_no") <= top)
        .select("customer_id", "rank_no", "product_id", *extra_columns, "score")
    )


def _count_buyers_with_top_seller(purchases: DataFrame) -> DataFrame:
    sales = purchases.groupBy("product_id", "seller").count()
    return sales.groupBy("product_id").agg(
        F.sum("count").alias("n_buyers"),
        F.max(F.struct("count", "seller"))["seller"].alias("seller"),
    )


def _rank_products_by_scope(products: DataFrame, scope_column: str) -> DataFrame:
    """Rank products by buyer count (``place``), globally and within any non-null scope."""
    scopes = F.array_compact(F.array(scope_column, F.lit(_GLOBAL_SCOPE)))
    products = products.withColumn("shelf", F.explode(scopes))
    values = {"place": F.lit(1), "sold": F.col("n_buyers")}
    ranked = with_running_sums(
        products, values, [F.desc("n_buyers"), "product_id"], ["shelf"]
    )
    share = F.col("n_buyers") / F.col("sold_overall")
    return materialize(ranked.withColumn("shelf_share", share))


def _compute_seller_lift(purchase_counts: DataFrame, rankings: DataFrame) -> float:
    """Estimate the probability above chance that two of a customer's products share a seller."""
    n = F.col("n_bought").cast("double")
    is_global = F.col("shelf") == _GLOBAL_SCOPE
    same_seller_pairs = F.sum(F.when(~is_global, n * (n - 1)))
    total_pairs = F.sum(F.when(is_global, n * (n - 1)))
    customers = purchase_counts.groupBy("customer_id").agg(
        safe_divide(same_seller_pairs, total_pairs).alias("share")
    )

    share = F.col("shelf_share")
    pair_probability = F.sum(share) ** 2 - F.sum(share**2)
    sellers = (
        rankings.where(is_global).groupBy("seller").agg(pair_probability.alias("share"))
    )
    lift = F.avg("share") - sellers.select(F.sum("share")).scalar()
    return min(
        max(customers.select(lift).first()[0] or 0, _MIN_WEIGHT), 1 - _MIN_WEIGHT
    )


def _get_top_unpurchased_ranks(
    ranked_purchases: DataFrame, purchase_counts: DataFrame, top: int
) -> DataFrame:
    """Return at least the first ``top`` unpurchased ranks per customer and scope.

    These ranks fall at most ``top`` positions after rank 0 or a purchased rank. Each purchase can
    therefore generate its candidates independently, which avoids the skew of collecting a
    high-volume customer's purchases in one task.
    """
    rank = F.col("place")
    in_range = F.col("place") <= F.col("n_bought") + top
    purchased_ranks = lookup(
        ranked_purchases.select(*_CUSTOMER_SCOPE_KEY, "place"),
        purchase_counts,
        _CUSTOMER_SCOPE_KEY,
        "inner",
    ).where(in_range)
    return (
        purchased_ranks.unionByName(purchase_counts.withColumn("place", F.lit(0)))
        .withColumn("behind", F.explode(F.sequence(F.lit(0), F.lit(top))))
        .groupBy(
            *_CUSTOMER_SCOPE_KEY, "n_bought", (rank + F.col("behind")).alias("place")
        )
        .agg(F.min("behind").alias("behind"))
        .where((F.col("behind") > 0) & in_range)
    )
