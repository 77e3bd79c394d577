"""End-to-end pipeline: event bus to lake, lake to staging, staging to the star schema."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderlake.sources.catalog import Catalog
from orderlake.sources.lake import Lake
from orderlake.streaming import runner
from orderlake.streaming.consumer import LIVE_INTERVAL, start_consumer
from orderlake.streaming.staging import start_staging
from orderlake.warehouse.arrivals import StagingFiles, Tracked
from orderlake.warehouse.refresh import is_up_to_date, refresh
from orderlake.warehouse.staged import Staged

REFRESH_SECONDS = 300


def sync_once(
    bus: DataFrame, lake: Lake, catalog: Catalog | None = None, whole_star: bool = True
) -> None:
    """Process all available data through each layer in sequence.

    Each layer checkpoints its progress, so it is safe to rerun after an interruption at any point.
    """
    runner.run(start_consumer(bus, lake, every=None))
    runner.run(start_staging(lake))
    refresh_from_staging(lake, whole_star)
    if catalog:
        catalog.register()


def refresh_from_staging(
    lake: Lake, whole_star: bool = True, items_as_of: StagingFiles | None = None
) -> bool:
    """Refresh the warehouse as of today if it is stale, and return whether a refresh ran."""
    staged = Tracked.of(Staged(lake.spark, lake.staging))
    if items_as_of:
        staged.files.rewind("items", items_as_of)
    if needs_refresh := not is_up_to_date(
        lake.warehouse.snapshot(), staged, whole_star
    ):
        today = datetime.now(UTC).date()
        refresh(lake.warehouse, staged, today, deduplicate=True, whole_star=whole_star)
    return needs_refresh


@dataclass(frozen=True)
class Deployment:
    """A lake's running consumer and staging queries, plus the periodic warehouse refresh."""

    lake: Lake
    consumer: list[StreamingQuery]
    copies: list[StreamingQuery]
    refresh_seconds: float

    @property
    def streams(self) -> list[StreamingQuery]:
        return [*self.consumer, *self.copies]

    def wait(self) -> None:
        """Refresh periodically until a query or a refresh fails, then raise its error."""
        while any(query.isActive for query in self.streams):
            self.refresh_when_due()

    def refresh_when_due(self) -> None:
        """Wait one refresh interval, then load the items staged by then. Queries keep running.

        Fact rows are immutable, and the payment streams may lag behind the item streams. Each layer
        therefore processes one more micro-batch first, to pick up the payments for these items.
        """
        runner.await_termination(self.streams, self.refresh_seconds)
        staging_snapshot = StagingFiles(self.lake.spark, self.lake.staging)
        for layer_queries in (self.consumer, self.copies):
            runner.await_next_batches(layer_queries)
        refresh_from_staging(self.lake, items_as_of=staging_snapshot)

    def catch_up(self) -> bool:
        """Wait for all available data to be staged, load it, and return whether a refresh ran."""
        for query in self.streams:
            query.processAllAvailable()
        return refresh_from_staging(self.lake)

    def wait_until_quiet(self) -> None:
        """Catch up once per refresh interval until an interval passes with no new data."""
        while self.catch_up():
            runner.await_termination(self.streams, self.refresh_seconds)


@contextmanager
def deployed(
    bus: DataFrame,
    lake: Lake,
    every: str = LIVE_INTERVAL,
    refresh_seconds: float = REFRESH_SECONDS,
    catalog: Catalog | None = None,
) -> Iterator[Deployment]:
    """Run all layers concurrently within the context, keeping ``catalog`` in sync if given."""
    if catalog:
        catalog.register()
    with (
        runner.running(
            start_consumer(bus, lake, every, catalog=catalog)
        ) as consumer_queries,
        runner.running(start_staging(lake, every, catalog)) as staging_queries,
    ):
        yield Deployment(lake, consumer_queries, staging_queries, refresh_seconds)
