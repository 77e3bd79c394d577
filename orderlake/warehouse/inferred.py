"""A star schema that handles late-arriving customers and products with inferred members.

An ID that is not staged yet gets a placeholder row. Once it is staged, that row is updated under
the same surrogate key, so the facts that reference it never change. Null IDs share one placeholder.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators import versioning
from orderlake.operators.dedup import last_per_key
from orderlake.operators.joins import lookup
from orderlake.schemas import BOOLEAN, DATE, schema
from orderlake.session import run_concurrently
from orderlake.sources.store import Transaction
from orderlake.sources.tables import union_all
from orderlake.sources.workspace import materialize
from orderlake.warehouse import dimensions
from orderlake.warehouse.arrivals import Tracked
from orderlake.warehouse.backlog import consume_backlog
from orderlake.warehouse.dimensions import Dimension
from orderlake.warehouse.facts import build_item_fact_columns, order_columns
from orderlake.warehouse.tables import FACT_TRANSACTIONS, KeyedTable
from orderlake.warehouse.writing import append_revisions


def _make_inferred_table(
    table: KeyedTable, required: tuple[str, ...], **extra_cols
) -> KeyedTable:
    extended_schema = schema(table.schema, **extra_cols)
    return replace(
        table, name=f"{table.name}_inferred", schema=extended_schema, required=required
    )


def _with_placeholders(dimension: Dimension) -> Dimension:
    table = _make_inferred_table(
        dimension.table, ("effective_date",), is_placeholder=BOOLEAN, filled_on=DATE
    )
    return replace(dimension, table=table)


DIMENSIONS = {
    "customer": _with_placeholders(dimensions.CUSTOMER),
    "product": _with_placeholders(dimensions.PRODUCT),
}
FACT = _make_inferred_table(
    FACT_TRANSACTIONS,
    FACT_TRANSACTIONS.required,
    customer_inferred=BOOLEAN,
    product_inferred=BOOLEAN,
)


def load_with_inferred_members(
    txn: Transaction, staged: Tracked, run_date: date
) -> None:
    """Load both dimensions, then every item that has an order. Staged rows are deduplicated."""
    backlog = consume_backlog(txn, FACT, staged, members=[])
    items = build_item_fact_columns(
        backlog.items, staged.payments, backlog.scope, deduplicate=True
    )
    orders = order_columns(staged.orders, backlog.scope, deduplicate=True)
    ready_items = materialize(lookup(items, orders, "order_id", "inner"))
    run_concurrently(
        txn.spark,
        lambda d: _load_dimension(d, txn, staged, ready_items, run_date),
        DIMENSIONS.values(),
    )

    fact_df = ready_items
    for name, dimension in DIMENSIONS.items():
        # Wrap the ID in a struct to make the join null-safe.
        join_key = F.struct(dimension.entity).alias("member")
        current_df = txn.read(dimension.table).where("is_current")
        is_inferred = F.col("is_placeholder").alias(f"{name}_inferred")
        dimension_keys = current_df.select(join_key, dimension.table.key, is_inferred)
        fact_df = lookup(
            fact_df.withColumn("member", join_key), dimension_keys, "member", "inner"
        )
    backlog.load(fact_df.withColumn("loaded_on", F.lit(run_date)))


def _load_dimension(
    dimension: Dimension,
    txn: Transaction,
    staged: Tracked,
    items: DataFrame,
    run_date: date,
) -> None:
    natural_key = dimension.entity
    existing_df = txn.read(dimension.table)
    latest_df = last_per_key(
        getattr(staged, dimension.source), [natural_key], "load_seq"
    )
    latest_df = materialize(
        dimension.attributes(latest_df).withColumn("is_placeholder", F.lit(False))
    )

    placeholders = existing_df.where("is_placeholder")
    resolved_df = placeholders.drop(*set(latest_df.columns) - {natural_key}).join(
        latest_df, natural_key
    )
    scd2_inputs = existing_df.where("NOT is_placeholder"), latest_df.join(
        placeholders, natural_key, "left_anti"
    )
    missing_ids = items.select(natural_key).subtract(
        latest_df.select(natural_key).union(existing_df.select(natural_key))
    )
    changes = [
        resolved_df.withColumn("filled_on", F.lit(run_date)),
        versioning.expire_and_insert(
            *scd2_inputs, natural_key, dimension.tracked, run_date
        ),
        versioning.as_current_versions(
            missing_ids.withColumn("is_placeholder", F.lit(True)), run_date
        ),
    ]
    versions = union_all(df.to(dimension.table.schema) for df in changes)
    append_revisions(txn, dimension.table, versions)
