"""Restatement of loaded fact rows by replaying the raw event archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.events.decoding import is_kind, valid_events
from orderlake.events.kinds import KINDS
from orderlake.operators.dedup import first_per_key
from orderlake.operators.joins import lookup
from orderlake.schemas import (
    BIGINT,
    EVENT_KEY,
    ITEM_KEY,
    LOADED_FACT,
    STRING,
    TABLES,
    schema,
)
from orderlake.sources.store import Store, Table
from orderlake.sources.workspace import materialize, scratch_scope
from orderlake.warehouse.facts import build_item_fact_columns, order_columns
from orderlake.warehouse.tables import FACT_TRANSACTIONS
from orderlake.warehouse.writing import ConstraintError

# Outcome of each row in the latest restatement's range: corrected, unchanged or unmatched.
RESTATED_ROWS = Table("restated_rows", schema(transaction_key=BIGINT, outcome=STRING))

_KEY_COLUMNS = ("transaction_key", *ITEM_KEY, "customer_key", "product_key")
_VALUE_COLUMNS = [name for name in LOADED_FACT.names if name not in _KEY_COLUMNS]


def restate(
    warehouse: Store, archive: DataFrame, start_date_key: int, end_date_key: int
) -> None:
    """Recompute the fact rows in an inclusive purchase date key range, preserving their keys.

    ``archive`` contains ``json_str`` and ``line_id``, the arrival order. Rows whose order or item
    is missing from it are unchanged. Only fact directories that overlap the range are rewritten.
    """
    in_range = F.col("purchase_date_key").between(start_date_key, end_date_key)
    with scratch_scope(), warehouse.change() as txn:
        loaded_df = txn.read(FACT_TRANSACTIONS).where(in_range)
        comparison_df = materialize(
            lookup(loaded_df, _replay_fact_values(archive), ITEM_KEY).select(
                "transaction_key", "replayed", _classify_outcome().alias("outcome")
            )
        )
        corrections = comparison_df.where("outcome = 'corrected'")

        def apply_corrections(df: DataFrame) -> DataFrame:
            values = F.coalesce("replayed", F.struct(*_VALUE_COLUMNS))
            df = df.join(corrections, "transaction_key", "left")
            return df.withColumns({name: values[name] for name in _VALUE_COLUMNS})

        if not corrections.isEmpty():
            before_df, after_df = txn.rewrite(
                FACT_TRANSACTIONS, in_range, apply_corrections
            )
            control_totals = [
                F.count("*"),
                F.sum(F.xxhash64(*_KEY_COLUMNS).cast("decimal(38)")),
            ]
            if (
                before_df.agg(*control_totals).first()
                != after_df.agg(*control_totals).first()
            ):
                raise ConstraintError(
                    "restating would change the rows or keys of the fact"
                )
        txn.replace(RESTATED_ROWS, comparison_df)


def _replay_fact_values(archive: DataFrame) -> DataFrame:
    """Recompute fact values as a ``replayed`` struct for each item that has an order."""
    events = valid_events(archive.withColumnRenamed("json_str", "payload"))
    staging_schemas = [TABLES[kind.staging_table] for kind in KINDS]
    columns = {
        name for table_schema in staging_schemas for name in table_schema.names
    } & set(events.columns)
    deduped_df = materialize(
        first_per_key(events, EVENT_KEY, "line_id").select("event_type", *columns)
    )
    orders, items, payments = (
        deduped_df.where(is_kind(k)).to(s) for k, s in zip(KINDS, staging_schemas)
    )
    fact_df = lookup(
        build_item_fact_columns(items, payments),
        order_columns(orders),
        "order_id",
        "inner",
    )
    return fact_df.select(*ITEM_KEY, F.struct(*_VALUE_COLUMNS).alias("replayed"))


def _classify_outcome() -> Column:
    return (
        F.when(F.isnull("replayed"), "unmatched")
        .when(F.col("replayed") == F.struct(*_VALUE_COLUMNS), "unchanged")
        .otherwise("corrected")
    )
