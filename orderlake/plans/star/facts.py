"""Fact table loads and dimension lookups for staged items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.money import total_or_zero
from orderlake.functions.times import day_of
from orderlake.operators.joins import lookup, lookup_as_of
from orderlake.plans.schedule import (
    LOAD_DATES,
    Dates,
    Load,
    backfill,
    get_unprocessed_rows,
    run_scheduled_refreshes,
)
from orderlake.schemas import ITEM_KEY, PAYMENT_TERMS
from orderlake.sources.lake import open_lake
from orderlake.sources.store import Transaction, Snapshot
from orderlake.sources.tables import union_all
from orderlake.warehouse import facts, tables
from orderlake.warehouse.arrivals import Tracked
from orderlake.warehouse.dimensions import build_date_dimension, load_payment_terms
from orderlake.warehouse.refresh import refresh, join_fact_to_dimensions
from orderlake.warehouse.staged import Staged


def load_fact_transactions(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    dates: Dates = LOAD_DATES,
) -> DataFrame:
    """Append item facts incrementally, using each ID's latest ``load_seq`` as its dimension key."""
    max_seq = F.max("load_seq")

    def apply_load(txn: Transaction, staged: Tracked, load: Load) -> None:
        customers = staged.customers.groupBy("customer_id").agg(
            max_seq.alias("customer_key")
        )
        products = staged.products.groupBy("product_id").agg(
            max_seq.alias("product_key")
        )
        dim_state = [
            str(staged.before),
            *map(staged.files.states.get, ("customers", "products")),
        ]
        facts.load_transactions(txn, staged, customers, products, dim_state, load.day)

    return backfill(
        spark, data_dir, lake_dir, tables.FACT_TRANSACTIONS, apply_load, dates
    )


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    deduplicate: bool = False,
    dates: Dates = LOAD_DATES,
) -> DataFrame:
    """Refresh the dimensions and fact table together on each load date; return the refresh log."""
    with open_lake(spark, lake_dir) as lake:
        run_scheduled_refreshes(dates, lake, data_dir, deduplicate=deduplicate)
        return lake.warehouse.read(tables.REFRESH_LOG)


def full_star_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    dates: Dates = LOAD_DATES,
) -> DataFrame:
    """Refresh all six tables on each load date; return the orders in each run's snapshot."""
    with open_lake(spark, lake_dir) as lake:
        snapshots = run_scheduled_refreshes(dates, lake, data_dir, whole_star=True)
    return union_all(
        _query_orders_from_star(snapshot).select(F.lit(run_date).alias("run_date"), "*")
        for run_date, snapshot in snapshots.items()
    )


def star_quarterly_sales(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load a deduplicated star schema, then aggregate sales by quarter, state and category."""
    staged = Staged(spark, data_dir)
    with open_lake(spark, lake_dir) as lake:
        refresh(lake.warehouse, staged, LOAD_DATES[-1], deduplicate=True)
        lake.warehouse.replace(tables.DIM_DATE, build_date_dimension(staged.orders))
        snapshot = lake.warehouse.snapshot()
    date_dim = snapshot.read(tables.DIM_DATE).withColumnRenamed(
        "date_key", "purchase_date_key"
    )
    return (
        lookup(
            join_fact_to_dimensions(snapshot), date_dim, "purchase_date_key", "inner"
        )
        .groupBy(
            "calendar_year", "quarter_no", "customer_state", "product_category_name"
        )
        .agg(
            F.count("*").alias("n_items"),
            total_or_zero(F.sum("item_price")).alias("revenue"),
            total_or_zero(F.sum("freight_value")).alias("freight"),
            total_or_zero(F.sum("payment_value")).alias("paired_payments"),
            F.avg("delivery_days").alias("avg_delivery_days"),
        )
    )


def fact_merge_late_payments(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    dates: Dates = LOAD_DATES,
) -> DataFrame:
    """Load an item fact table, merging late-arriving payments into previously loaded rows."""

    def apply_load(txn: Transaction, staged: Tracked, load: Load) -> None:
        facts.merge_item_payments(txn, staged, load.day)

    fact = backfill(
        spark, data_dir, lake_dir, tables.FACT_ITEM_PAYMENTS, apply_load, dates
    )
    return fact.drop("is_paid")


def assign_surrogate_keys(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    dates: Dates = LOAD_DATES[1:],
) -> DataFrame:
    """Assign consecutive surrogate keys to order items, continuing the sequence across loads."""

    def apply_load(txn: Transaction, staged: Tracked, load: Load) -> None:
        items = get_unprocessed_rows(txn, tables.ITEM_KEYS, staged, "items")
        facts.load_item_keys(txn, items, load.number)

    return backfill(spark, data_dir, lake_dir, tables.ITEM_KEYS, apply_load, dates)


def fact_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the order fact table, with item and payment totals at order grain."""
    with open_lake(spark, lake_dir) as lake:
        staged = Tracked.of(Staged(spark, data_dir))
        with lake.warehouse.change() as txn:
            load_payment_terms(txn, staged)
            facts.load_order_totals(txn, staged)
        return lake.warehouse.read(tables.FACT_ORDERS).drop(
            "payment_key", *tables.AUDIT_COLUMNS
        )


def fact_asof_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sold items to their customer location and product category as of the purchase date."""
    staged = Staged(spark, data_dir)
    customers = staged.daily_customers().selectExpr(
        "customer_id", "load_date AS customer_since", "customer_city", "customer_state"
    )
    products = staged.daily_products().selectExpr(
        "product_id", "load_date AS product_since", "product_category_name"
    )
    items = staged.sold_items().withColumn("purchase_date", day_of("purchase_ts"))
    items = lookup_as_of(
        items, customers, "customer_id", "purchase_date", "customer_since"
    )
    items = lookup_as_of(
        items, products, "product_id", "purchase_date", "product_since"
    )
    return items.select(
        *ITEM_KEY,
        "purchase_date",
        F.col("customer_since").isNotNull().alias("customer_found"),
        "customer_city",
        "customer_state",
        F.col("product_since").isNotNull().alias("product_found"),
        "product_category_name",
    )


def fact_pending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged items the fact load skips, flagging the missing order, customer or product."""
    staged = Staged(spark, data_dir)
    lookup_tables = {
        "order": staged.first_orders().select("order_id", "customer_id"),
        "customer": staged.customers.select("customer_id").distinct(),
        "product": staged.products.select("product_id").distinct(),
    }
    items = staged.first_items()
    for name, lookup_df in lookup_tables.items():
        items = lookup(
            items, lookup_df.withColumn(f"has_{name}", F.lit(True)), f"{name}_id"
        )
    return items.selectExpr(
        *ITEM_KEY,
        "has_order IS NULL AS order_missing",
        "has_order IS NOT NULL AND has_customer IS NULL AS customer_missing",
        "has_product IS NULL AS product_missing",
        "ingested_at AS waiting_since",
    ).where("order_missing OR customer_missing OR product_missing")


def _query_orders_from_star(snapshot: Snapshot) -> DataFrame:
    def count_by(df: DataFrame, key: str, count_col: str) -> DataFrame:
        return df.groupBy(key).agg(F.count("*").alias(count_col))

    customers = snapshot.read(tables.DIM_CUSTOMER).where("is_current")
    lookup_tables = {
        "order_id": count_by(
            snapshot.read(tables.FACT_TRANSACTIONS), "order_id", "n_transactions"
        ),
        "customer_id": count_by(customers, "customer_id", "n_customer_rows"),
        "payment_key": snapshot.read(tables.DIM_PAYMENTS),
        "purchase_date_key": snapshot.read(tables.DIM_DATE).withColumnsRenamed(
            {"date_key": "purchase_date_key", "calendar_date": "purchase_date"}
        ),
    }
    orders = snapshot.read(tables.FACT_ORDERS)
    for join_key, lookup_df in lookup_tables.items():
        orders = lookup(orders, lookup_df, join_key)
    return orders.fillna(0, ["n_transactions", "n_customer_rows"]).select(
        "order_id",
        "purchase_date",
        "weekday_no",
        "n_items",
        "n_payments",
        "items_total",
        "paid_total",
        "payment_key",
        *PAYMENT_TERMS,
        "n_transactions",
        "n_customer_rows",
    )
