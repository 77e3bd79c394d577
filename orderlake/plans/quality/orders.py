"""Consistency checks across orders, items and payments."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.money import sum_amounts, total_or_zero
from orderlake.functions.text import is_non_empty
from orderlake.functions.times import elapsed_seconds, minutes
from orderlake.operators.ordered import with_previous
from orderlake.schemas import PAYMENT_KEY
from orderlake.warehouse.staged import Staged

# (later, earlier) milestone pairs: the first must not precede the second.
_MILESTONE_ORDER = (
    ("approved", "purchase"),
    ("carrier", "approved"),
    ("delivered", "carrier"),
    ("delivered", "purchase"),
    ("estimated", "purchase"),
)
# Line numbers fit in 31 bits, which limits an order to about half a million blocks.
_LINES_PER_BLOCK = 4096


def payment_pairing_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount per order that the item fact table loses by joining payment n to item n."""
    staged = Staged(spark, data_dir)
    item_keys = staged.items.selectExpr(
        "order_id", "order_item_id AS payment_sequential"
    ).distinct()
    is_paired = F.col("is_paired")
    return (
        staged.first_payments()
        .join(item_keys.withColumn("is_paired", F.lit(True)), list(PAYMENT_KEY), "left")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("n_payments"),
            F.count_if(is_paired.isNull()).alias("n_unpaired"),
            sum_amounts("payment_value").alias("paid_total"),
            sum_amounts(F.when(is_paired, F.col("payment_value"))).alias(
                "paired_total"
            ),
        )
        .where(F.col("n_unpaired") > 0)
        .withColumn(
            "lost_total", total_or_zero(F.col("paid_total") - F.col("paired_total"))
        )
    )


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed and paid amounts per order, flagging orphaned orders, items and payments."""
    staged = Staged(spark, data_dir)
    orders = (
        staged.orders.select("order_id").distinct().withColumn("has_order", F.lit(True))
    )
    order_total = sum_amounts("price") + sum_amounts("freight_value")
    bills = staged.first_items().groupBy("order_id").agg(order_total.alias("billed"))
    payments = (
        staged.first_payments()
        .groupBy("order_id")
        .agg(sum_amounts("payment_value").alias("paid"))
    )

    billed = total_or_zero("billed")
    paid = total_or_zero("paid")
    status = (
        F.when(F.col("has_order").isNull(), "no_order")
        .when(F.col("billed").isNull(), "no_items")
        .when(F.col("paid").isNull(), "no_payments")
        .when(paid == billed, "balanced")
        .when(paid > billed, "overpaid")
        .otherwise("underpaid")
    )
    return (
        orders.unionByName(bills, allowMissingColumns=True)
        .unionByName(payments, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(*[F.max(name).alias(name) for name in ("has_order", "billed", "paid")])
        .select(
            "order_id",
            billed.alias("billed"),
            paid.alias("paid"),
            total_or_zero(paid - billed).alias("difference"),
            status.alias("verdict"),
        )
    )


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with inconsistent milestones or status, returning one row per rule violation."""

    def build_violation(
        rule: str, is_violated: Column, seconds_early: Column
    ) -> Column:
        row = F.struct(
            F.lit(rule).alias("rule_name"), seconds_early.alias("seconds_early")
        )
        return F.when(is_violated, row)

    violations = [
        build_violation(
            f"{later}_before_{earlier}",
            F.col(f"{later}_ts") < F.col(f"{earlier}_ts"),
            elapsed_seconds(f"{later}_ts", f"{earlier}_ts"),
        )
        for later, earlier in _MILESTONE_ORDER
    ]
    missing_ts = (F.col("order_status") == "delivered") & F.col("delivered_ts").isNull()
    violations.append(
        build_violation("delivered_without_time", missing_ts, F.lit(None).cast("long"))
    )
    orders = Staged(spark, data_dir).first_orders()
    return orders.select("order_id", F.inline(F.array(*violations))).where(
        "rule_name IS NOT NULL"
    )


def item_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each order's line numbers, which indicate lost item events.

    Line numbers are bucketed into blocks so that a very large order is never collected in a single
    task. A gap falls either within a block or between two blocks.
    """
    line_number = F.col("order_item_id")
    line_numbers = F.col("numbers")
    blocks = (
        Staged(spark, data_dir)
        .items.where(line_number > 0)
        .groupBy("order_id", F.floor(line_number / _LINES_PER_BLOCK))
        .agg(F.sort_array(F.collect_set(line_number)).alias("numbers"))
    )
    intra_block_pairs = blocks.select(
        "order_id",
        F.inline(
            F.arrays_zip(line_numbers, F.slice(line_numbers, 2, _LINES_PER_BLOCK))
        ),
    ).toDF("order_id", "below", "above")
    prev_block_end = F.lag("last", default=0).over(
        Window.partitionBy("order_id").orderBy("above")
    )
    inter_block_pairs = blocks.select(
        "order_id",
        F.array_min(line_numbers).alias("above"),
        F.array_max(line_numbers).alias("last"),
    ).select("order_id", prev_block_end.alias("below"), "above")
    return (
        intra_block_pairs.unionByName(inter_block_pairs)
        .selectExpr(
            "order_id",
            "below + 1 AS first_missing",
            "above - 1 AS last_missing",
            "above - below - 1 AS n_missing",
        )
        .where("n_missing > 0")
    )


def double_submitted_orders(
    spark: SparkSession, data_dir: str, within_minutes: int = 10
) -> DataFrame:
    """Find orders that repeat a customer's basket under a new ID within ``within_minutes``."""
    staged = Staged(spark, data_dir)
    # Summing hashes is order-independent and accounts for quantities, so baskets need not be
    # collected. Two hashes with different seeds form a 128-bit fingerprint.
    hashes = [
        F.xxhash64(F.lit(seed), "product_id").cast("decimal(19)") for seed in (1, 2)
    ]
    baskets = (
        staged.first_items()
        .where("product_id IS NOT NULL")
        .groupBy("order_id")
        .agg(F.concat_ws(":", *map(F.sum, hashes)).alias("basket"))
    )
    orders = staged.first_orders().where(is_non_empty("customer_id"))
    orders = orders.select("order_id", "customer_id", "purchase_ts").join(
        baskets, "order_id"
    )
    sort_cols = ["purchase_ts", "order_id"]
    return (
        with_previous(orders, sort_cols, sort_cols, ["customer_id", "basket"])
        .where(
            F.col("purchase_ts") - F.col("previous.purchase_ts")
            <= minutes(within_minutes)
        )
        .select(
            "order_id",
            F.col("previous.order_id").alias("previous_order_id"),
            "customer_id",
            elapsed_seconds("previous.purchase_ts", "purchase_ts").alias("gap_seconds"),
        )
    )
