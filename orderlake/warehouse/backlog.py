"""Incremental detection of staged items missing from a fact table, avoiding a full comparison.

Staging is never truncated, so nearly all of its items are already loaded. Each load processes the
items added since the previous load (see ``arrivals``) and stores those it cannot load yet as
pending. The same logic applies at any data volume.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import Scope, lookup, prefilter_by_join_keys
from orderlake.schemas import ITEM_KEY, ITEMS
from orderlake.sources.store import Transaction, Table
from orderlake.sources.workspace import materialize
from orderlake.warehouse.arrivals import Tracked
from orderlake.warehouse.tables import KeyedTable
from orderlake.warehouse.writing import append_rows


@dataclass(frozen=True)
class Backlog:
    """Staged ``items`` that are missing from ``fact`` and may be ready to load."""

    change: Transaction
    fact: KeyedTable
    items: DataFrame
    scope: Scope
    has_all_waiting: bool

    def load(self, fact_df: DataFrame) -> DataFrame:
        """Append the fact rows built from the backlog and store the remaining items as pending."""
        written_df = append_rows(self.change, self.fact, fact_df)
        pending_df = _exclude_loaded_items(self.items, written_df)
        if self.has_all_waiting:
            self.change.replace(pending_items_table(self.fact), pending_df)
        else:
            self.change.append(
                pending_items_table(self.fact), pending_df.where("is_new")
            )
        return written_df


def pending_items_table(fact: Table) -> Table:
    """Return the table of items pending for ``fact``. Some may have been loaded since."""
    return Table(f"{fact.name}_waiting", ITEMS)


def consume_backlog(
    txn: Transaction, fact: KeyedTable, staged: Tracked, members: list
) -> Backlog:
    """Return new items and pending items to retry, and advance the fact table's watermarks.

    ``members`` is a fingerprint of the known customers and products, and must change whenever any
    job adds one. Some items stay pending indefinitely, so while it is unchanged since the previous
    load, only pending items with a new order row are retried.
    """
    metadata = txn.notes(fact)
    loaded_df = txn.read(fact)
    watermarks = metadata.get("seen")
    has_new_members = members != metadata.get("members")
    metadata.update(seen=staged.marks, members=members)
    increment = staged.arrivals("items", watermarks)
    if increment.are_all:
        return Backlog(
            txn,
            fact,
            _exclude_loaded_items(increment.rows, loaded_df),
            Scope(),
            has_all_waiting=True,
        )

    pending_df = txn.read(pending_items_table(fact)).withColumn("is_new", F.lit(False))
    if not has_new_members:
        pending_df = prefilter_by_join_keys(
            pending_df, staged.arrivals("orders", watermarks).rows, "order_id"
        )
    candidates = Scope.of(
        increment.rows.withColumn("is_new", F.lit(True)).unionByName(pending_df)
    )
    unloaded_df = materialize(
        _exclude_loaded_items(candidates.rows, candidates.narrow(loaded_df, *ITEM_KEY))
    )
    return Backlog(
        txn, fact, unloaded_df, Scope(unloaded_df, candidates.n_rows), has_new_members
    )


def _exclude_loaded_items(items: DataFrame, loaded_df: DataFrame) -> DataFrame:
    return lookup(items, loaded_df.select(*ITEM_KEY).distinct(), ITEM_KEY, "left_anti")
