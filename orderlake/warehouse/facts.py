"""Loaders for the fact tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import to_amount, sum_amounts, total_or_zero
from orderlake.functions.times import date_key, delivery_measures
from orderlake.operators.dedup import first_per_key
from orderlake.operators.joins import (
    Scope,
    left_join_many,
    lookup,
    prefilter_by_join_keys,
)
from orderlake.operators.ordered import with_row_numbers
from orderlake.schemas import ITEM_KEY, ORDER_KEY, PAYMENT_KEY, PAYMENT_TERMS
from orderlake.sources.store import Transaction
from orderlake.sources.tables import union_all
from orderlake.sources.workspace import materialize
from orderlake.warehouse.arrivals import Tracked
from orderlake.warehouse.backlog import consume_backlog
from orderlake.warehouse.staged import Staged
from orderlake.warehouse.tables import (
    DIM_PAYMENTS,
    FACT_ITEM_PAYMENTS,
    FACT_ORDERS,
    FACT_TRANSACTIONS,
    ITEM_KEYS,
)
from orderlake.warehouse.writing import append_keyed_rows, last_key


def load_transactions(
    txn: Transaction,
    staged: Tracked,
    customer_keys: DataFrame,
    product_keys: DataFrame,
    members: list,
    run_date: date,
    deduplicate: bool = False,
) -> DataFrame:
    """Append the staged items that have not been loaded yet, and return the new fact rows.

    An item stays pending until its order, customer and product all exist. It is joined to the
    payment whose sequence number equals its line number, and is never updated once loaded. IDs
    with multiple surrogate keys fan out in the join. So do duplicate staged rows, unless
    ``deduplicate`` keeps only the first. ``members`` must change whenever the keys gain a new ID.
    """
    backlog = consume_backlog(txn, FACT_TRANSACTIONS, staged, members)
    scope = backlog.scope
    orders = order_columns(staged.orders, scope, deduplicate)
    if scope.rows is not None:
        orders = materialize(orders)
        customer_keys = prefilter_by_join_keys(customer_keys, orders, "customer_id")
    # Resolve the customer ID to its smaller surrogate key before orders fan out to items.
    orders = lookup(orders, customer_keys, "customer_id", "inner")
    items = build_item_fact_columns(backlog.items, staged.payments, scope, deduplicate)
    items = lookup(
        items, scope.narrow(product_keys, "product_id"), "product_id", "inner"
    )
    fact_df = lookup(items, orders, "order_id", "inner")
    return backlog.load(fact_df.withColumn("loaded_on", F.lit(run_date)))


def order_columns(
    orders: DataFrame, scope: Scope = Scope(), deduplicate: bool = False
) -> DataFrame:
    """Build the item fact's order-level columns from the staged orders in ``scope``."""
    orders = scope.narrow(orders, *ORDER_KEY)
    if deduplicate:
        orders = first_per_key(orders, ORDER_KEY, "ingested_at")
    derived_cols = {
        f"{n}_date_key": date_key(f"{n}_ts")
        for n in ("purchase", "approved", "delivered")
    }
    derived_cols |= delivery_measures()
    return orders.withColumns(derived_cols).select(
        "order_id", "customer_id", "order_status", *derived_cols
    )


def build_item_fact_columns(
    items: DataFrame,
    payments: DataFrame,
    scope: Scope = Scope(),
    deduplicate: bool = False,
) -> DataFrame:
    """Build the fact's item and payment columns. ``items`` must already be within ``scope``."""
    payments = scope.narrow(_key_payments_by_item(payments), *ITEM_KEY)
    if deduplicate:
        payments = first_per_key(payments, ITEM_KEY, "ingested_at").drop("ingested_at")
        joined_df = first_per_key(items, ITEM_KEY, "ingested_at").join(
            payments, list(ITEM_KEY), "left"
        )
    else:
        joined_df = left_join_many(items, payments.drop("ingested_at"), ITEM_KEY)
    amounts = {
        name: to_amount(name) for name in ("price", "freight_value", "payment_value")
    }
    return joined_df.withColumns(amounts).withColumnRenamed("price", "item_price")


def load_order_totals(txn: Transaction, staged: Tracked) -> DataFrame:
    """Upsert order fact rows for the orders with newly staged order, item or payment rows.

    ``payment_key`` references the terms of an order's first payment, which must already be loaded.
    Returns the rows written.
    """
    metadata = txn.notes(FACT_ORDERS)
    sources = ("orders", "items", "payments")
    increments = [staged.arrivals(table, metadata.get("seen")) for table in sources]
    metadata.update(seen=staged.marks, revision=metadata.get("revision", 0) + 1)
    if any(increment.are_all for increment in increments):
        txn.clear(FACT_ORDERS)
        scope = Scope()
    else:
        scope = Scope.of(
            union_all(increment.rows.select("order_id") for increment in increments)
        )
    totals = _aggregate_order_totals(
        *[scope.narrow(getattr(staged, table), "order_id") for table in sources]
    )
    payment_keys = txn.read(DIM_PAYMENTS).select(
        "payment_key", F.struct(*PAYMENT_TERMS).alias("terms")
    )
    fact_df = lookup(totals, payment_keys, "terms").withColumn(
        "revision", F.lit(metadata["revision"])
    )
    return txn.append(FACT_ORDERS, fact_df)


def merge_item_payments(txn: Transaction, staged: Staged, run_date: date) -> None:
    """Insert new items that have an order, and attach payments to all unpaid items.

    Only the inserted and the newly paid rows are written.
    """
    join_keys = list(ITEM_KEY)
    existing_df = txn.read(FACT_ITEM_PAYMENTS)
    orders = staged.orders.select("order_id").distinct()
    unloaded_df = staged.first_items().join(existing_df, join_keys, "left_anti")
    inserts_df = lookup(unloaded_df, orders, "order_id", "left_semi").select(
        *join_keys,
        to_amount("price").alias("item_price"),
        F.lit(run_date).alias("loaded_on"),
        F.lit(True).alias("is_new"),
    )
    unpaid_df = existing_df.where("NOT is_paid").select(
        *join_keys, "item_price", "loaded_on", F.lit(False).alias("is_new")
    )
    payments = first_per_key(
        _key_payments_by_item(staged.payments), join_keys, "ingested_at"
    ).select(
        *join_keys,
        "payment_type",
        to_amount("payment_value").alias("payment_value"),
        F.lit(run_date).alias("payment_attached_on"),
    )
    upserts_df = (
        inserts_df.unionByName(unpaid_df)
        .join(payments, join_keys, "left")
        .withColumn("is_paid", F.col("payment_attached_on").isNotNull())
        .where("is_new OR is_paid")
    )
    txn.append(FACT_ITEM_PAYMENTS, upserts_df)


def load_item_keys(txn: Transaction, items: DataFrame, load_no: int) -> None:
    """Assign new items consecutive surrogate keys after the last key, in natural key order."""
    existing_df = txn.read(ITEM_KEYS)
    new_items = (
        items.select(*ITEM_KEY)
        .distinct()
        .join(existing_df, list(ITEM_KEY), "left_anti")
    )
    surrogate_key = F.col("number") + last_key(txn, ITEM_KEYS)
    keyed_df = with_row_numbers(new_items, "number", ITEM_KEY).withColumn(
        "transaction_key", surrogate_key
    )
    append_keyed_rows(txn, ITEM_KEYS, keyed_df.withColumn("load_no", F.lit(load_no)))


def _aggregate_order_totals(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per order, aggregating items and payments separately to avoid join fan-out."""
    seller_totals = (
        first_per_key(items, ITEM_KEY, "ingested_at")
        .groupBy("order_id", "seller_id")
        .agg(
            F.count("*").alias("n_items"),
            sum_amounts("price").alias("items_total"),
            sum_amounts("freight_value").alias("freight_total"),
        )
    )
    item_totals = seller_totals.groupBy("order_id").agg(
        F.count("seller_id").alias("n_sellers"),
        *[
            F.sum(name).alias(name)
            for name in ("n_items", "items_total", "freight_total")
        ],
    )
    sequence_nulls_last = F.struct(F.isnull("payment_sequential"), "payment_sequential")
    payment_totals = (
        first_per_key(payments, PAYMENT_KEY, "ingested_at")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("n_payments"),
            sum_amounts("payment_value").alias("paid_total"),
            F.min_by(F.struct(*PAYMENT_TERMS), sequence_nulls_last).alias("terms"),
        )
    )
    totals = {
        name: total_or_zero(name)
        for name in ("items_total", "freight_total", "paid_total")
    }
    return (
        first_per_key(orders, ORDER_KEY, "ingested_at")
        .join(item_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .fillna(0, ["n_items", "n_sellers", "n_payments"])
        .withColumns(totals | delivery_measures())
        .withColumn("purchase_date_key", date_key("purchase_ts"))
    )


def _key_payments_by_item(payments: DataFrame) -> DataFrame:
    """Add the ``order_item_id`` join key, matching an order's payment n to its item n."""
    return payments.withColumn("order_item_id", F.col("payment_sequential"))
