"""Backfill from staged history by replaying the loads for a series of past dates."""

from collections.abc import Callable, Iterator, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.lake import Lake, open_lake
from orderlake.sources.store import Transaction, Snapshot, Table
from orderlake.sources.workspace import scratch_scope
from orderlake.warehouse.arrivals import Tracked
from orderlake.warehouse.refresh import get_last_run_date, refresh
from orderlake.warehouse.staged import Staged
from orderlake.warehouse.tables import AUDIT_COLUMNS

Dates = Sequence[date]
LOAD_DATES = (date(2024, 5, 1), date(2024, 9, 1), date(2025, 5, 1))


class Load(NamedTuple):
    """A load run on ``day``. ``before`` is its exclusive arrival cutoff, or None for no cutoff."""

    number: int
    day: date
    previous_day: date | None
    before: date | None

    def is_new(self, arrival_col: str) -> Column:
        """Return a predicate for rows whose ``arrival_col`` falls in this load's interval."""
        predicate = (
            F.col(arrival_col) >= self.previous_day
            if self.previous_day
            else F.lit(True)
        )
        return (
            predicate & (F.col(arrival_col) < self.before) if self.before else predicate
        )


def iter_loads(dates: Dates = LOAD_DATES) -> Iterator[Load]:
    """Yield the loads for ascending ``dates``, numbered from 1. The last load has no cutoff."""
    for number, (previous_day, day) in enumerate(zip([None, *dates], dates), start=1):
        yield Load(
            number, day, previous_day, before=None if number == len(dates) else day
        )


def backfill(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None,
    table: Table,
    apply_load: Callable[[Transaction, Tracked, Load], None],
    dates: Dates,
) -> DataFrame:
    """Apply and commit each load in order, then return ``table`` from the warehouse.

    Completed loads are skipped, so an interrupted backfill can be resumed. Raises ``ValueError``
    if staging has changed but no loads are pending; pass a later date in that case.
    """
    with open_lake(spark, lake_dir) as lake:
        staged = Tracked.of(Staged(spark, data_dir))
        metadata = lake.warehouse.snapshot().notes(table)
        pending = [
            load
            for load in iter_loads(dates)
            if str(load.day) > metadata.get("backfilled_to", "")
        ]
        if not pending and metadata.get("backfill_saw") != staged.marks:
            raise ValueError(
                f"staging has changed since the last load of {table.name}; add a date"
            )
        for load in pending:
            staged_as_of = staged.until(load.before)
            with scratch_scope(), lake.warehouse.change() as txn:
                apply_load(txn, staged_as_of, load)
                txn.notes(table).update(
                    backfilled_to=str(load.day), backfill_saw=staged_as_of.marks
                )
        return lake.warehouse.read(table).drop(*AUDIT_COLUMNS)


def get_unprocessed_rows(
    txn: Transaction, table: Table, staged: Tracked, source: str
) -> DataFrame:
    """Return rows of staging table ``source`` not yet processed by the backfill of ``table``."""
    return staged.arrivals(source, txn.notes(table).get("backfill_saw")).rows


def run_scheduled_refreshes(
    dates: Dates, lake: Lake, data_dir: str, **options: bool
) -> dict[date, Snapshot]:
    """Run pending refreshes and return their snapshots by date. The last refresh always runs."""
    staged = Tracked.of(Staged(lake.spark, data_dir))
    snapshots = {}
    for load in iter_loads(dates):
        if load.before is None or load.day > get_last_run_date(
            lake.warehouse.snapshot()
        ):
            refresh(lake.warehouse, staged.until(load.before), load.day, **options)
            snapshots[load.day] = lake.warehouse.snapshot()
    return snapshots
