"""Recover events that were archived but never processed."""

from itertools import count

from orderlake.events.decoding import to_processed_rows
from orderlake.events.kinds import KINDS, EventKind
from orderlake.events.replay import deduplicate_archived_events
from orderlake.session import run_concurrently
from orderlake.sources.lake import Lake
from orderlake.streaming import runner
from orderlake.streaming.consumer import create_processed_sink
from orderlake.streaming.deployment import refresh_from_staging
from orderlake.streaming.staging import start_staging


def recover_from_archive(lake: Lake) -> None:
    """Backfill archived events whose key has no processed row, through staging to the warehouse.

    Recovery does not read the bus or modify existing rows. It is idempotent, so it can be rerun or
    resumed. Stop the consumer while it runs. Recovered keys are not added to the consumer's
    deduplication state, so a later duplicate is written again, but the refresh ignores it.
    """

    def backfill_missing_events(kind: EventKind) -> None:
        sink = create_processed_sink(lake, kind)
        batch_id = next(
            batch_id for n in count() if not sink.finish(batch_id := f"recovery-{n}")
        )
        missing = deduplicate_archived_events(
            lake.read_raw(), kind, known=lake.read_processed(kind)
        )
        sink.add(to_processed_rows(missing, kind), batch_id)

    run_concurrently(lake.spark, backfill_missing_events, KINDS)
    runner.run(start_staging(lake))
    refresh_from_staging(lake)
