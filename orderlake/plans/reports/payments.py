"""Payment reports: payment type mix and installment cash flow."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.money import safe_divide, to_amount, sum_amounts, total_or_zero
from orderlake.functions.times import month_start
from orderlake.warehouse.staged import Staged

_MAX_INSTALLMENTS = 120


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total value, share and mean installments per payment type and purchase month."""
    stats = (
        _read_order_payments(spark, data_dir)
        .groupBy("purchase_month", "payment_type")
        .agg(
            F.count("*").alias("n_payments"),
            F.count_distinct("order_id").alias("n_orders"),
            sum_amounts("payment_value").alias("paid_total"),
            F.avg("payment_installments").alias("avg_installments"),
        )
    )
    share = safe_divide(
        "paid_total", F.sum("paid_total").over(Window.partitionBy("purchase_month"))
    )
    *leading_cols, installments_col = stats.columns
    return stats.select(*leading_cols, share.alias("share"), installments_col)


def installment_cash_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate installments by purchase month and due month.

    Installments are whole cents, with the remainder added to the first. Payments are
    pre-aggregated by month and plan length, so only the aggregates are exploded into due months.
    """
    installments = F.col("payment_installments")
    plan_length = F.when(
        installments.between(1, _MAX_INSTALLMENTS), installments
    ).otherwise(1)
    cents = F.coalesce(to_amount("payment_value") * 100, F.lit(0)).cast("decimal(18)")
    plans = (
        _read_order_payments(spark, data_dir)
        .withColumns({"length": plan_length, "cents": cents})
        .groupBy("purchase_month", "length")
        .agg(
            F.count("*").alias("n_payments"),
            F.sum(F.expr("cents DIV length").cast("decimal(18)")).alias("monthly"),
            F.sum(F.col("cents") % F.col("length")).alias("remainder"),
        )
    )
    cents_due = F.col("monthly") + F.when(
        F.col("step") == 0, F.col("remainder")
    ).otherwise(0)
    return (
        plans.withColumn("step", F.explode(F.sequence(F.lit(0), F.col("length") - 1)))
        .groupBy(
            "purchase_month", F.add_months("purchase_month", "step").alias("due_month")
        )
        .agg(
            F.sum("n_payments").alias("n_installments"),
            total_or_zero(F.sum(cents_due) / 100).alias("amount_due"),
        )
    )


def _read_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = Staged(spark, data_dir)
    payments = staged.with_order(staged.first_payments())
    return payments.withColumn("purchase_month", month_start("purchase_ts"))
