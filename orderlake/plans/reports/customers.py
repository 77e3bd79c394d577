"""Customer reports: cohort retention, RFM scores, distinct buyers and identity resolution.

``customer_id`` identifies an account. ``customer_unique_id`` identifies a person, who may have
multiple accounts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.money import safe_divide, sum_amounts, total_or_zero
from orderlake.functions.text import is_non_empty
from orderlake.functions.times import day_of, month_start
from orderlake.operators.components import component_roots
from orderlake.operators.joins import lookup
from orderlake.operators.quantiles import percentiles
from orderlake.sources.lake import open_lake
from orderlake.sources.store import Table
from orderlake.sources.workspace import materialize
from orderlake.warehouse.staged import Staged

DAILY_BUYERS = Table(
    "daily_buyers", schemas.schema(purchase_date=schemas.DATE, sketch=schemas.BINARY)
)
# 2^14 registers: 16 KB per day, with a standard error of 0.8%.
_SKETCH_BITS = 14


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    staged = Staged(spark, data_dir)
    active_months = (
        _join_identified_customers(staged, staged.first_orders())
        .select("customer_unique_id", month_start("purchase_ts").alias("month"))
        .groupBy("customer_unique_id")
        .agg(
            F.min("month").alias("cohort_month"), F.collect_set("month").alias("months")
        )
        .select("cohort_month", F.explode("months").alias("month"))
    )
    months_since = F.months_between("month", "cohort_month").cast("int")
    return (
        active_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("n_active"))
        .withColumn(
            "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_month"))
        )
        .withColumn("retention", safe_divide("n_active", "cohort_size"))
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each person's recency, frequency and spend by quintile, from 1 (worst) to 5.

    A person outranks at least 20% of all persons if and only if they are above the 20th
    percentile, and likewise for the other quintiles. Twelve cutoffs thus replace three global sorts.
    """
    staged = Staged(spark, data_dir)
    rfm = compute_rfm_metrics(
        _join_identified_customers(staged, with_order_spend(staged)),
        "customer_unique_id",
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    stacked = rfm.select(
        *[metric.cast(schemas.TOTAL).alias(score) for score, metric in metrics.items()]
    ).unpivot([], list(metrics), "score", "merit")
    quintiles = {f"p{percent}": percent for percent in (20, 40, 60, 80)}
    cutoffs = {
        row.score: row
        for row in percentiles(stacked, ["score"], "merit", quintiles).collect()
    }

    scores = dict.fromkeys(metrics, F.lit(1))
    for score, row in cutoffs.items():
        scores[score] += sum(
            (metrics[score] > row[quintile]).cast("int") for quintile in quintiles
        )
    return rfm.withColumns(scores)


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate daily and trailing 30-day distinct accounts from stored HyperLogLog sketches."""
    sketches = (
        Staged(spark, data_dir)
        .orders.where(is_non_empty("customer_id"))
        .groupBy(day_of("purchase_ts").alias("purchase_date"))
        .agg(F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"))
    )
    with open_lake(spark, lake_dir) as lake:
        stored_sketches = lake.store("summaries").replace(DAILY_BUYERS, sketches)
    daily_estimate = F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))
    return (
        stored_sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(29))))
        .groupBy(F.date_add("purchase_date", "age").alias("purchase_date"))
        .agg(
            F.max(daily_estimate).alias("buyers_1d"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers_30d"),
        )
        .where("buyers_1d IS NOT NULL")
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts by person, linking shared and changed IDs transitively across all loads."""
    customers = Staged(spark, data_dir).customers.where(is_non_empty("customer_id"))
    links = customers.select("customer_id", "customer_unique_id").distinct()
    links = links.where(is_non_empty("customer_unique_id"))
    # Link each account to the smallest account ID sharing its unique ID to avoid an all-pairs join.
    min_ids = links.groupBy("customer_unique_id").agg(
        F.min("customer_id").alias("first_id")
    )
    roots = component_roots(
        lookup(links, min_ids, "customer_unique_id"), "customer_id", "first_id"
    )
    sizes = roots.groupBy(F.col("root").alias("group_id")).agg(
        F.count("*").alias("n_others")
    )
    accounts = (
        customers.select("customer_id")
        .distinct()
        .join(roots.withColumnRenamed("node", "customer_id"), "customer_id", "left")
        .withColumn("group_id", F.coalesce("root", "customer_id"))
    )
    n_accounts = F.coalesce("n_others", F.lit(0)) + 1
    return lookup(accounts, sizes, "group_id").select(
        "customer_id", "group_id", n_accounts.alias("n_accounts")
    )


def with_order_spend(staged: Staged) -> DataFrame:
    """Return all orders with ``spend``, the sum of item prices (null for orders without items)."""
    spend = (
        staged.first_items()
        .groupBy("order_id")
        .agg(sum_amounts("price").alias("spend"))
    )
    return staged.first_orders().join(spend, "order_id", "left")


def compute_rfm_metrics(orders: DataFrame, buyer_col: str) -> DataFrame:
    """Compute recency, order count and total spend per ``buyer_col``.

    Recency is the number of days from the buyer's last order to the latest order overall.
    """
    buyers = materialize(
        orders.groupBy(buyer_col).agg(
            F.max(day_of("purchase_ts")).alias("last_day"),
            F.count("*").alias("frequency"),
            total_or_zero(F.sum("spend")).alias("monetary"),
        )
    )
    recency = F.datediff(buyers.select(F.max("last_day")).scalar(), "last_day")
    return buyers.select(
        buyer_col, recency.alias("recency_days"), "frequency", "monetary"
    )


def _join_identified_customers(staged: Staged, orders: DataFrame) -> DataFrame:
    return staged.with_customer(orders).where(is_non_empty("customer_unique_id"))
