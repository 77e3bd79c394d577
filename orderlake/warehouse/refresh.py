"""Scheduled warehouse refresh: load dimensions, then facts, in a single transaction."""

import logging
from datetime import date
from functools import partial
from operator import call

from pyspark.sql import DataFrame

from orderlake.operators.joins import lookup
from orderlake.session import run_concurrently
from orderlake.sources.store import Transaction, Snapshot, Store, Table
from orderlake.sources.tables import literal_table
from orderlake.sources.workspace import scratch_scope
from orderlake.warehouse import tables
from orderlake.warehouse.arrivals import Tracked
from orderlake.warehouse.dimensions import (
    CUSTOMER,
    PRODUCT,
    Dimension,
    extend_calendar,
    load_payment_terms,
)
from orderlake.warehouse.facts import load_order_totals, load_transactions
from orderlake.warehouse.staged import Staged
from orderlake.warehouse.tables import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_TRANSACTIONS,
    REFRESH_LOG,
)
from orderlake.warehouse.writing import check_foreign_keys

log = logging.getLogger(__name__)

# The item fact table with its dimensions, and the full star schema.
CORE_TABLES = (DIM_CUSTOMER, DIM_PRODUCT, FACT_TRANSACTIONS)
STAR_TABLES = (*CORE_TABLES, tables.DIM_DATE, tables.DIM_PAYMENTS, tables.FACT_ORDERS)


def refresh(
    warehouse: Store,
    staged: Staged,
    run_date: date,
    deduplicate: bool = False,
    whole_star: bool = False,
) -> None:
    """Refresh ``CORE_TABLES``, or all ``STAR_TABLES``, from staging and log the changes.

    Safe for a scheduler to retry: a failed run commits nothing, and a rerun of the latest run is
    skipped unless something has changed. An earlier run date is rejected. Every staged row is
    loaded, including duplicates, unless ``deduplicate`` is set to keep one current version per ID
    and one fact row per item.
    """
    staged, snapshot = Tracked.of(staged), warehouse.snapshot()
    if run_date < get_last_run_date(snapshot):
        raise ValueError(
            f"cannot refresh as of {run_date} after {get_last_run_date(snapshot)}"
        )
    if run_date == get_last_run_date(snapshot) and is_up_to_date(
        snapshot, staged, whole_star
    ):
        log.warning(
            "skipping the refresh of %s: the warehouse is already that far", run_date
        )
        return

    with scratch_scope(), warehouse.change() as change:
        change.create_if_missing(*CORE_TABLES, REFRESH_LOG)
        load_core = partial(_load_core, change, staged, run_date, deduplicate)
        if whole_star:
            extra_loaders = [
                partial(loader, change, staged)
                for loader in (_load_orders, extend_calendar)
            ]
            items, orders, _ = run_concurrently(
                warehouse.spark, call, [load_core, *extra_loaders]
            )
            check_foreign_keys(change, items, orders)
        else:
            load_core()
        change.append(REFRESH_LOG, _build_refresh_log_rows(snapshot, change, run_date))
        refresh_state = _get_refresh_state(change, staged, whole_star)
        change.notes(REFRESH_LOG).update(
            run_date=run_date.isoformat(), basis=refresh_state
        )
    row_counts = {table.name: change.notes(table)["n_rows"] for table in CORE_TABLES}
    log.info("published the refresh of %s with these rows: %s", run_date, row_counts)


def get_last_run_date(snapshot: Snapshot) -> date:
    """Return the date of the latest refresh, or ``date.min`` if there is none."""
    return date.fromisoformat(
        snapshot.notes(REFRESH_LOG).get("run_date", date.min.isoformat())
    )


def is_up_to_date(snapshot: Snapshot, staged: Tracked, whole_star: bool) -> bool:
    """Return whether staging and the dimension members are unchanged since the latest refresh."""
    return snapshot.notes(REFRESH_LOG).get("basis") == _get_refresh_state(
        snapshot, staged, whole_star
    )


def join_fact_to_dimensions(snapshot: Snapshot) -> DataFrame:
    """Join the fact table to the attributes of the dimension versions it references."""
    fact_df = snapshot.read(FACT_TRANSACTIONS)
    for dimension in (DIM_CUSTOMER, DIM_PRODUCT):
        attributes = snapshot.read(dimension).drop(
            *tables.VALIDITY.names, *tables.AUDIT_COLUMNS
        )
        fact_df = lookup(fact_df, attributes, dimension.key, "inner")
    return fact_df


def _load_core(
    change: Transaction, staged: Tracked, day: date, deduplicate: bool
) -> DataFrame:
    def load_dimension(dimension: Dimension) -> DataFrame:
        if deduplicate:
            dimension.load_latest(change, staged, day)
        else:
            dimension.load(change, getattr(staged, dimension.source), day)
        return dimension.current_keys(change)

    dimension_keys = run_concurrently(change.spark, load_dimension, (CUSTOMER, PRODUCT))
    return load_transactions(
        change,
        staged,
        *dimension_keys,
        _get_dimension_row_counts(change),
        day,
        deduplicate,
    )


def _load_orders(change: Transaction, staged: Tracked) -> DataFrame:
    load_payment_terms(change, staged)
    return load_order_totals(change, staged)


def _get_dimension_row_counts(snapshot: Snapshot) -> list[int]:
    """Return dimension row counts. Rows are never deleted, so any new member changes a count."""
    return [
        snapshot.notes(table).get("n_rows", 0) for table in (DIM_CUSTOMER, DIM_PRODUCT)
    ]


def _get_refresh_state(snapshot: Snapshot, staged: Tracked, whole_star: bool) -> list:
    return [staged.marks, _get_dimension_row_counts(snapshot), whole_star]


def _build_refresh_log_rows(
    before: Snapshot, after: Snapshot, run_date: date
) -> DataFrame:
    entries = []
    for table in CORE_TABLES:
        n_inserted, n_expired = (
            _get_metric_delta(before, after, table, n) for n in ("n_rows", "n_expired")
        )
        entries.append(
            (run_date, table.name, n_inserted, n_expired, after.notes(table)["n_rows"])
        )
    return literal_table(after.spark, REFRESH_LOG.schema, entries)


def _get_metric_delta(
    before: Snapshot, after: Snapshot, table: Table, metric: str
) -> int:
    return after.notes(table).get(metric, 0) - before.notes(table).get(metric, 0)
