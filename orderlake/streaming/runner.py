"""Start and supervise streaming queries."""

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderlake.sources.workspace import scratch_scope

_POLL_SECONDS = 0.25
_ADAPTIVE = "spark.sql.adaptive.enabled"


def for_each_batch(
    stream: DataFrame, handle: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return an update-mode writer that calls ``handle`` with each micro-batch and its ID.

    Spark disables adaptive query execution (AQE) for stateful streams. The batch is already
    planned by the time ``handle`` runs, so the session's AQE setting can be restored, letting the
    handler's joins and writes split skewed partitions and size output files.
    """

    def handle_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        conf = batch_df.sparkSession.conf
        previous_aqe = conf.get(_ADAPTIVE)
        conf.set(_ADAPTIVE, stream.sparkSession.conf.get(_ADAPTIVE))
        try:
            with scratch_scope():
                handle(batch_df, batch_id)
        finally:
            conf.set(_ADAPTIVE, previous_aqe)

    return stream.writeStream.outputMode("update").foreachBatch(handle_with_aqe)


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a query, resuming from its checkpoint.

    If ``every`` is a trigger interval such as '5 seconds', the query runs until stopped.
    Otherwise it processes the available input and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


@contextmanager
def running(queries: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Yield the started queries, and stop them on exit or if any query fails to start."""
    started = []
    try:
        for query in queries:
            started.append(query)
        yield started
    finally:
        for query in started:
            query.stop()


def await_termination(
    queries: Sequence[StreamingQuery], seconds: float = float("inf")
) -> None:
    """Wait until all queries terminate or ``seconds`` elapse, failing fast on the first error."""
    deadline = time.monotonic() + seconds
    while True:
        active = [query for query in queries if query.isActive]
        for query in queries:
            if query not in active and (error := query.exception()):
                raise error
        if not active or time.monotonic() >= deadline:
            return
        active[0].awaitTermination(_POLL_SECONDS)


def await_next_batches(queries: Sequence[StreamingQuery]) -> None:
    """Wait until each query completes a trigger that started after this call, or terminates.

    Unlike ``processAllAvailable``, this returns even if data arrives continuously.
    """
    called_at = datetime.now(UTC)

    def is_pending(query: StreamingQuery) -> bool:
        progress = query.lastProgress
        return query.isActive and (
            not progress or datetime.fromisoformat(progress.timestamp) < called_at
        )

    while any(map(is_pending, queries)):
        await_termination(queries, _POLL_SECONDS)
    await_termination(queries, 0)


def run(queries: StreamingQuery | Iterable[StreamingQuery]) -> None:
    """Run queries to completion. If one fails, stop the others and raise its error."""
    with running(
        [queries] if isinstance(queries, StreamingQuery) else queries
    ) as started:
        await_termination(started)
