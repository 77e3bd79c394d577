"""Product reports: revenue rankings, price statistics and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.money import is_finite, safe_divide, sum_amounts
from orderlake.functions.text import is_non_empty
from orderlake.operators import baskets
from orderlake.operators.joins import lookup
from orderlake.operators.ordered import with_running_sums
from orderlake.operators.quantiles import medians
from orderlake.schemas import ITEM_KEY
from orderlake.sources.workspace import materialize
from orderlake.warehouse.staged import Staged


def top_products_per_category(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Return the top products by revenue in each category."""
    staged = Staged(spark, data_dir)
    # Spark applies the rank limit in each task before the shuffle, which avoids skew on category.
    rank_window = Window.partitionBy("category").orderBy(
        F.desc("revenue"), "product_id"
    )
    return (
        staged.with_product(_aggregate_product_sales(staged))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .where(F.col("rank_no") <= top)
        .select("category", "rank_no", "product_id", "n_items", "revenue")
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue: A is the first 80%, B the next 15%, C the rest."""
    revenue = F.col("revenue")
    products = (
        _aggregate_product_sales(Staged(spark, data_dir))
        .where(revenue > 0)
        .drop("n_items")
    )
    ranked = with_running_sums(
        products,
        {"rank_no": F.lit(1), "earned": revenue},
        [revenue.desc(), "product_id"],
    )
    prior_revenue_x100 = (F.col("earned") - revenue) * 100
    total_revenue = F.col("earned_overall")
    abc_class = (
        F.when(prior_revenue_x100 < total_revenue * 80, "A")
        .when(prior_revenue_x100 < total_revenue * 95, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "rank_no",
        "revenue",
        safe_divide("earned", total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 4, min_items: int = 5
) -> DataFrame:
    """Find items priced more than ``factor`` times above or below their product's exact median."""
    items = materialize(
        Staged(spark, data_dir)
        .first_items()
        .where(is_finite("price") & is_non_empty("product_id"))
        .select(*ITEM_KEY, "product_id", "price")
    )
    price, median = F.col("price"), F.col("median")
    median_prices = medians(items, ["product_id"], "price")
    median_prices = median_prices.where((F.col("n_values") >= min_items) & (median > 0))
    direction = F.when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        lookup(items, median_prices, "product_id", "inner")
        .where(direction.isNotNull())
        .select(
            *items.columns,
            median.alias("median_price"),
            F.col("n_values").alias("n_items"),
            direction.alias("direction"),
        )
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 prices per category, with a rank error of at most 0.1%."""
    staged = Staged(spark, data_dir)
    probs = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx("price", list(probs.values()), accuracy=1000)
    return (
        staged.with_product(staged.first_items().where(is_finite("price")))
        .groupBy("category")
        .agg(
            F.count("*").alias("n_items"),
            *[quantiles[i].alias(n) for i, n in enumerate(probs)],
        )
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that were ordered together at least twice, with their lift."""
    basket_items = _get_basket_items(Staged(spark, data_dir))
    n_baskets = basket_items.select(F.count_distinct("basket").cast("double")).scalar()
    return baskets.repeated_pairs(basket_items).select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        "n_both",
        "n_a",
        "n_b",
        (
            F.col("n_both") * n_baskets / (F.col("n_a").cast("double") * F.col("n_b"))
        ).alias("lift"),
    )


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products with ten iterations of weighted PageRank on the co-purchase graph."""
    basket_items = _get_basket_items(Staged(spark, data_dir))
    scores = baskets.page_rank(basket_items, steps=10, damping=0.85)
    ranked = baskets.neighbour_counts(basket_items).join(scores, "item")
    return ranked.withColumnRenamed("item", "product_id")


def frequent_category_sets(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 3,
    inverse_min_support: int = 2000,
) -> DataFrame:
    """Find frequent itemsets of any size among the categories that are ordered together."""
    staged = Staged(spark, data_dir)
    basket_items = (
        staged.with_product(staged.items.select("order_id", "product_id").distinct())
        .where(is_non_empty("product_category_name"))
        .selectExpr("order_id AS basket", "category AS item")
    )
    return baskets.frequent_itemsets(
        basket_items, min_baskets, inverse_min_support
    ).select(
        F.array_join(F.sort_array("items"), "|").alias("categories"),
        F.size("items").alias("set_size"),
        "n_baskets",
        "support",
    )


def _aggregate_product_sales(staged: Staged) -> DataFrame:
    return (
        staged.first_items()
        .where(is_non_empty("product_id"))
        .groupBy("product_id")
        .agg(F.count("*").alias("n_items"), sum_amounts("price").alias("revenue"))
    )


def _get_basket_items(staged: Staged) -> DataFrame:
    items = staged.items.where(is_non_empty("product_id"))
    return baskets.with_anchor_basket(
        items.selectExpr("order_id AS basket", "product_id AS item")
    )
