"""Consume the event bus into a raw archive and cleaned order, item and payment tables."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.events.decoding import is_kind, to_processed_rows, valid_events
from orderlake.events.kinds import KINDS, EventKind
from orderlake.schemas import EVENT_KEY
from orderlake.sources.catalog import Catalog
from orderlake.sources.folder import Folder
from orderlake.sources.lake import Lake, write_processed
from orderlake.sources.store import evenly
from orderlake.streaming import runner
from orderlake.streaming.dedup import deduplicate_keep_first
from orderlake.streaming.sinks import FileSink, cached

# Trigger interval for a long-running consumer.
LIVE_INTERVAL = "5 seconds"
# Uncompressed, the archive is larger than all other layers. Gzip is not splittable, so a large
# batch is written as many files.
_ARCHIVE_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "100000"}


def start_consumer(
    bus: DataFrame,
    lake: Lake,
    every: str | None = LIVE_INTERVAL,
    shared_read: bool = False,
    catalog: Catalog | None = None,
) -> Iterator[StreamingQuery]:
    """Start the queries for all four sinks; pass the result to ``runner.run``.

    Each sink has its own checkpoint and bus reader, so a slow sink does not block the others.
    With ``shared_read`` the three tables share one reader, for a bus that limits or bills per
    reader. The two modes have incompatible checkpoints, so a lake must keep its initial mode.
    """
    shared = [KINDS]
    separate = [(kind,) for kind in KINDS]
    selected_groups, conflicting_groups = (
        (shared, separate) if shared_read else (separate, shared)
    )
    if any(
        Folder(lake.spark, _checkpoint(lake, kinds)).exists()
        for kinds in conflicting_groups
    ):
        raise ValueError(f"{lake.root} was begun with shared_read={not shared_read}")
    yield start_raw_archive(bus, lake, every)
    for kinds in selected_groups:
        yield start_processed(bus, lake, *kinds, every=every, catalog=catalog)


def start_raw_archive(
    bus: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append every payload, unmodified, to the raw zone as gzipped JSON files."""
    writer = bus.select(F.col("payload").alias("json_str")).writeStream.format("json")
    writer = writer.options(path=lake.raw, **_ARCHIVE_WRITE_OPTIONS)
    return runner.start(writer, lake.checkpoint("raw"), every)


def start_processed(
    bus: DataFrame,
    lake: Lake,
    *kinds: EventKind,
    every: str | None = None,
    catalog: Catalog | None = None,
) -> StreamingQuery:
    """Append the first valid event per business key to the processed tables of ``kinds``."""
    events_df = valid_events(bus, *kinds)
    key_cols = kinds[0].key if len(kinds) == 1 else EVENT_KEY
    value_cols = {name for kind in kinds for name in kind.schema.names} - set(key_cols)
    deduped_df = deduplicate_keep_first(
        events_df, key_cols, [name for name in events_df.columns if name in value_cols]
    )
    sinks = {kind: create_processed_sink(lake, kind, catalog) for kind in kinds}

    def write_table(batch_df: DataFrame, batch_id: int, kind: EventKind) -> None:
        # Rebalance when long-running: a file per state partition per batch soon adds up to millions.
        sinks[kind].add(
            to_processed_rows(evenly(batch_df) if every else batch_df, kind), batch_id
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if len(kinds) == 1:
            write_table(batch_df, batch_id, *kinds)
            return
        with cached(batch_df):
            for kind in kinds:
                write_table(batch_df.where(is_kind(kind)), batch_id, kind)

    return runner.start(
        runner.for_each_batch(deduped_df, write_batch), _checkpoint(lake, kinds), every
    )


def create_processed_sink(
    lake: Lake, kind: EventKind, catalog: Catalog | None = None
) -> FileSink:
    """Create a processed table's sink. If given, ``catalog`` is refreshed after each batch."""
    return FileSink(
        lake.spark,
        lake.processed(kind),
        lambda df, path: write_processed(df, kind, path),
        catalog and partial(catalog.show_new_files, kind.table),
    )


def _checkpoint(lake: Lake, kinds: tuple[EventKind, ...]) -> str:
    return lake.checkpoint("_".join(kind.table for kind in kinds))
