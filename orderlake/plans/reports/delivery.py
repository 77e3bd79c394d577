"""Fulfilment reports: delivery times, on-time performance and freight costs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.money import safe_divide, sum_amounts, total_or_zero
from orderlake.functions.text import is_non_empty
from orderlake.functions.times import (
    day_of,
    delivery_measures,
    elapsed_seconds,
    is_late,
    month_start,
)
from orderlake.operators.quantiles import percentiles
from orderlake.warehouse.staged import Staged

# Start and end timestamp columns for each fulfilment stage.
_STAGES = {
    "approval": ("purchase_ts", "approved_ts"),
    "handling": ("approved_ts", "carrier_ts"),
    "transit": ("carrier_ts", "delivered_ts"),
    "total": ("purchase_ts", "delivered_ts"),
}
# Lower bounds of the weight bands, in grams.
_WEIGHT_BANDS = (0, 500, 1000, 2000, 5000, 10000)


def late_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late delivery rate, mean delay and mean delivery time per customer state."""
    staged = Staged(spark, data_dir)
    delivered = (
        staged.first_orders()
        .where(is_late().isNotNull())
        .withColumns(delivery_measures())
    )
    n_late = F.count_if(F.col("delivery_delay_days") > 0)
    return (
        staged.with_customer(delivered)
        .groupBy("state")
        .agg(
            F.count("*").alias("n_orders"),
            n_late.alias("n_late"),
            safe_divide(n_late, F.count("*")).alias("late_rate"),
            F.avg("delivery_delay_days").alias("avg_delay_days"),
            F.avg("delivery_days").alias("avg_delivery_days"),
        )
    )


def delivery_stage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact duration percentiles in seconds per fulfilment stage and purchase month."""
    durations = (
        Staged(spark, data_dir)
        .first_orders()
        .select(
            month_start("purchase_ts").alias("purchase_month"),
            *[
                elapsed_seconds(*ts_cols).alias(stage)
                for stage, ts_cols in _STAGES.items()
            ],
        )
        .unpivot("purchase_month", list(_STAGES), "stage", "seconds")
        .where("seconds IS NOT NULL")
    )
    percentile_levels = {f"p{percent}_seconds": percent for percent in (50, 90, 99)}
    stats = percentiles(
        durations, ["purchase_month", "stage"], "seconds", percentile_levels
    )
    return stats.withColumnRenamed("n_values", "n_orders")


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approved, shipped and delivered orders per purchase week.

    A later milestone implies the earlier ones, even if their timestamps are missing.
    """
    return (
        Staged(spark, data_dir)
        .first_orders()
        .groupBy(F.trunc(day_of("purchase_ts"), "week").alias("week_start"))
        .agg(
            F.count("*").alias("n_orders"),
            F.count(F.coalesce("approved_ts", "carrier_ts", "delivered_ts")).alias(
                "n_approved"
            ),
            F.count(F.coalesce("carrier_ts", "delivered_ts")).alias("n_shipped"),
            F.count("delivered_ts").alias("n_delivered"),
            F.count_if(F.col("order_status") == "canceled").alias("n_canceled"),
        )
        .withColumn("delivered_rate", safe_divide("n_delivered", "n_orders"))
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, open and overdue orders at the end of each day.

    To avoid exploding orders into one row per day, each order emits +1 when it enters a state
    and -1 on delivery. Running sums of these deltas give the daily backlog.
    """
    purchased = day_of("purchase_ts")
    delivered = day_of("delivered_ts")
    day_after_estimate = F.date_add(day_of("estimated_ts"), 1)
    overdue = F.when(
        day_after_estimate.isNotNull(), F.greatest(purchased, day_after_estimate)
    )

    def delta(day: Column, metric: str, value: int) -> Column:
        return F.struct(
            day.alias("day"), F.lit(metric).alias("count"), F.lit(value).alias("by")
        )

    def state_deltas(state: str, start: Column) -> list[Column]:
        entered = start.isNotNull() & (delivered.isNull() | (delivered > start))
        return [
            F.when(entered, delta(start, state, 1)),
            F.when(entered, delta(delivered, state, -1)),
        ]

    def sum_deltas(metric: str) -> Column:
        return F.sum(F.when(F.col("count") == metric, F.col("by")).otherwise(0)).alias(
            metric
        )

    deltas = F.array(
        delta(purchased, "new", 1),
        *state_deltas("open", purchased),
        *state_deltas("overdue", overdue),
    )
    daily_deltas = (
        Staged(spark, data_dir)
        .first_orders()
        .where("order_status IS DISTINCT FROM 'canceled'")
        .select(F.inline(deltas))
        .where("day IS NOT NULL")
        .groupBy("day")
        .agg(sum_deltas("new"), sum_deltas("open"), sum_deltas("overdue"))
    )

    # At most one row per day from here on. Counts are forward-filled until the next change.
    day_window = Window.orderBy("day")
    last_purchase = F.max(F.when(F.col("new") > 0, F.col("day"))).over(
        Window.partitionBy()
    )
    running_totals = daily_deltas.withColumns(
        {
            "n_open": F.sum("open").over(day_window),
            "n_overdue": F.sum("overdue").over(day_window),
            "through": F.least(
                F.date_sub(F.lead("day").over(day_window), 1), last_purchase
            ),
        }
    )
    n_new = F.when(F.col("backlog_date") == F.col("day"), F.col("new")).otherwise(0)
    return (
        running_totals.where("day <= through")
        .withColumn("backlog_date", F.explode(F.sequence("day", "through")))
        .select("backlog_date", n_new.alias("n_new"), "n_open", "n_overdue")
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, missed shipping deadlines and late deliveries per seller."""
    missed_deadline = F.col("carrier_ts") > F.col("shipping_limit_ts")
    seller_orders = (
        Staged(spark, data_dir)
        .sold_items()
        .where(is_non_empty("seller_id"))
        .groupBy("seller_id", "order_id")
        .agg(
            F.count("*").alias("n_items"),
            sum_amounts("price").alias("revenue"),
            F.count_if(missed_deadline).alias("n_missed"),
            F.count(missed_deadline).alias("n_deadlines"),
            F.max(is_late().cast("int")).alias("late"),
        )
    )
    return seller_orders.groupBy("seller_id").agg(
        F.sum("n_items").alias("n_items"),
        F.count("*").alias("n_orders"),
        total_or_zero(F.sum("revenue")).alias("revenue"),
        safe_divide(F.sum("n_missed"), F.sum("n_deadlines")).alias(
            "late_handover_rate"
        ),
        F.avg("late").alias("late_delivery_rate"),
    )


def freight_by_weight_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the freight-to-revenue ratio by destination state and product weight band."""
    staged = Staged(spark, data_dir)
    weight_g = F.when(F.col("product_weight_g") > 0, F.col("product_weight_g"))
    weight_band = F.greatest(
        *[F.when(weight_g >= bound, bound) for bound in _WEIGHT_BANDS]
    )
    return (
        staged.described_items()
        .groupBy("state", weight_band.alias("band_from_g"))
        .agg(
            F.count("*").alias("n_items"),
            sum_amounts("freight_value").alias("freight"),
            sum_amounts("price").alias("revenue"),
        )
        .withColumn("freight_ratio", safe_divide("freight", "revenue"))
    )
