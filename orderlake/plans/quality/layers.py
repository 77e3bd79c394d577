"""Cross-layer audits: reconciliation, ingestion lag and join fan-out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.events.kinds import KINDS
from orderlake.events.reconciliation import reconcile, summarize_reconciliation
from orderlake.functions.times import days_between, month_start
from orderlake.operators.joins import lookup
from orderlake.operators.quantiles import percentiles
from orderlake.schemas import ITEM_KEY, ORDER_KEY, PAYMENT_KEY
from orderlake.sources.bus import bus_path, stream_bus
from orderlake.sources.lake import open_lake
from orderlake.sources.tables import union_all
from orderlake.streaming import runner
from orderlake.streaming.consumer import start_consumer
from orderlake.streaming.staging import start_processed_copy
from orderlake.warehouse.staged import Staged


def layer_reconciliation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Consume and stage bus events, then reconcile the archive, lake and staging by key."""
    with open_lake(spark, lake_dir) as lake:
        runner.run(
            start_consumer(stream_bus(spark, bus_path(data_dir)), lake, every=None)
        )
        runner.run(start_processed_copy(lake, kind) for kind in KINDS)
        return summarize_reconciliation(reconcile(lake))


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of days from purchase to first ingestion, per table and purchase month.

    The upper percentiles indicate when a purchase date can be closed for compaction and reporting.
    """
    staged = Staged(spark, data_dir)
    tables = {
        "orders": staged.first_orders(),
        "items": staged.sold_items(),
        "payments": staged.with_order(staged.first_payments()),
    }
    lags = union_all(
        df.select(
            F.lit(name).alias("table_name"),
            month_start("purchase_ts").alias("purchase_month"),
            days_between("purchase_ts", "ingested_at").alias("days"),
        )
        for name, df in tables.items()
    )
    percentile_levels = {
        "p50_days": 50,
        "p95_days": 95,
        "p99_days": 99,
        "max_days": 100,
    }
    stats = percentiles(
        lags, ["table_name", "purchase_month"], "days", percentile_levels
    )
    return stats.withColumnRenamed("n_values", "n_rows")


def fact_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that would yield multiple fact rows in an initial refresh without deduplication.

    ``n_fact_rows`` is the product of the item-product, order-customer and payment match counts.
    Only counts are joined, so the audit stays cheap even when the actual load would cause a row
    explosion.
    """
    staged = Staged(spark, data_dir)

    def count_matches(
        df: DataFrame, key: tuple[str, ...], entity: str, dim: DataFrame
    ) -> DataFrame:
        join_key = f"{entity}_id"
        row_counts = df.groupBy(*key, join_key).agg(F.count("*").alias("n_copies"))
        version_counts = dim.groupBy(join_key).agg(F.count("*").alias("n_versions"))
        n_matches = F.sum(F.col("n_copies") * F.col("n_versions")).alias(
            f"{entity}_matches"
        )
        return (
            lookup(row_counts, version_counts, join_key, "inner")
            .groupBy(*key)
            .agg(n_matches)
        )

    payments = (
        staged.payments.groupBy(*PAYMENT_KEY).count().toDF(*ITEM_KEY, "payment_matches")
    )
    items = count_matches(staged.items, ITEM_KEY, "product", staged.products)
    items = items.join(payments, list(ITEM_KEY), "left").fillna(0, ["payment_matches"])
    orders = count_matches(staged.orders, ORDER_KEY, "customer", staged.customers)
    n_fact_rows = F.expr(
        "product_matches * customer_matches * greatest(payment_matches, 1)"
    )
    return (
        lookup(items, orders, "order_id", "inner")
        .withColumn("n_fact_rows", n_fact_rows)
        .where("n_fact_rows > 1")
    )
