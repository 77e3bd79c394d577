"""Sales over time, by category, state and seller."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.money import safe_divide, sum_amounts, total_or_zero
from orderlake.functions.text import is_non_empty
from orderlake.functions.times import day_of, month_start
from orderlake.operators.joins import lookup
from orderlake.sources.workspace import materialize
from orderlake.warehouse.staged import Staged


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, distinct customers, items, revenue and freight by purchase date."""
    staged = Staged(spark, data_dir)
    items_by_order = staged.first_items().groupBy("order_id")
    order_totals = items_by_order.agg(
        F.count("*").alias("n_items"),
        sum_amounts("price").alias("revenue"),
        sum_amounts("freight_value").alias("freight"),
    )
    return (
        staged.first_orders()
        .join(order_totals, "order_id", "left")
        .groupBy(day_of("purchase_ts").alias("purchase_date"))
        .agg(
            F.count("*").alias("n_orders"),
            F.count_distinct("customer_id").alias("n_customers"),
            F.coalesce(F.sum("n_items"), F.lit(0)).alias("n_items"),
            total_or_zero(F.sum("revenue")).alias("revenue"),
            total_or_zero(F.sum("freight")).alias("freight"),
        )
    )


def top_categories(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the top categories by revenue, with their share of total revenue."""
    staged = Staged(spark, data_dir)
    categories = materialize(
        staged.with_product(staged.first_items())
        .groupBy("category")
        .agg(
            sum_amounts("price").alias("revenue"),
            F.count("*").alias("n_items"),
            F.count_distinct("order_id").alias("n_orders"),
        )
    )
    sort_cols = [F.desc("revenue"), "category"]
    rank = F.row_number().over(Window.orderBy(*sort_cols))
    share = safe_divide("revenue", categories.select(F.sum("revenue")).scalar())
    top_rows = categories.orderBy(*sort_cols).limit(top)
    return top_rows.select(rank.alias("rank_no"), "*", share.alias("share"))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of items, distinct orders and revenue over month, state and category.

    Each order has one month and one state, so order counts are additive across both. Only category
    needs a second order-level grouping set; the rest is rolled up from the smaller pre-aggregates.
    """
    staged = Staged(spark, data_dir)
    order_totals = (
        staged.with_product(staged.first_items())
        .groupingSets([["order_id", "category"], ["order_id"]], "order_id", "category")
        .agg(F.count("*").alias("n_items"), sum_amounts("price").alias("revenue"))
    )
    orders = staged.with_customer(staged.first_orders()).withColumns(
        {"purchase_month": month_start("purchase_ts"), "n_orders": F.lit(1)}
    )
    measures = [
        F.sum("n_items").alias("n_items"),
        F.sum("n_orders").alias("n_orders"),
        total_or_zero(F.sum("revenue")).alias("revenue"),
    ]
    dims = ["purchase_month", "state", "category"]
    base_totals = (
        lookup(order_totals, orders, "order_id", "inner").groupBy(*dims).agg(*measures)
    )
    grouping_sets = [
        dims,
        ["purchase_month", "category"],
        ["state", "category"],
        ["category"],
    ]
    return base_totals.groupingSets(grouping_sets, *dims).agg(*measures)


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly revenue per category, with its growth rate and running total."""
    staged = Staged(spark, data_dir)
    monthly_sales = (
        staged.with_product(staged.sold_items())
        .groupBy("category", month_start("purchase_ts").alias("sold_in"))
        .agg(sum_amounts("price").alias("revenue"))
    )
    # Fill gaps by exploding each row across the empty months before the category's next sale.
    next_sale_month = F.lead("sold_in").over(
        Window.partitionBy("category").orderBy("sold_in")
    )
    gap_end = F.coalesce(F.add_months(next_sale_month, -1), "sold_in")
    has_sales = F.col("purchase_month") == F.col("sold_in")
    gap_filled = (
        monthly_sales.withColumn(
            "n_empty", F.months_between(gap_end, "sold_in").cast("int")
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), "n_empty")))
        .withColumn("purchase_month", F.add_months("sold_in", "step"))
        .withColumn("revenue", total_or_zero(F.when(has_sales, F.col("revenue"))))
    )
    category_window = Window.partitionBy("category").orderBy("purchase_month")
    prev_revenue = F.lag("revenue").over(category_window)
    return gap_filled.select(
        "category",
        "purchase_month",
        "revenue",
        safe_divide(F.col("revenue") - prev_revenue, prev_revenue).alias("growth"),
        total_or_zero(F.sum("revenue").over(category_window)).alias("running_revenue"),
    )


def rolling_seller_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per seller, with trailing 7-day and 28-day totals."""
    daily_revenue = (
        Staged(spark, data_dir)
        .sold_items()
        .where(is_non_empty("seller_id"))
        .groupBy("seller_id", day_of("purchase_ts").alias("purchase_date"))
        .agg(sum_amounts("price").alias("revenue"))
    )
    # Window partitions stay small: each seller has at most one row per day after aggregation.
    window = Window.partitionBy("seller_id").orderBy(F.unix_date("purchase_date"))
    rolling_totals = {
        f"revenue_{days}d": total_or_zero(
            F.sum("revenue").over(window.rangeBetween(1 - days, 0))
        )
        for days in (7, 28)
    }
    return daily_revenue.withColumns(rolling_totals)
