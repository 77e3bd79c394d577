"""Streaming deduplication with bounded state, so it can run indefinitely.

A watermark would also bound the state, but it drops all late records, even those with unseen
keys. Instead, seen keys are stored in a table that is committed together with the emitted
events, and time is used only to expire them.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.events.decoding import valid_events
from orderlake.schemas import BIGINT, EVENT_KEY, INT, STRING, TIME, schema
from orderlake.sources.store import Transaction, Store, Table
from orderlake.sources.workspace import materialize
from orderlake.streaming.sinks import start_transactional_sink

_KEY = schema(event_type=STRING, order_id=STRING, line_no=INT)
RECENT_EVENTS = Table(
    "recent_events",
    schema(_KEY, sequence_number=BIGINT, arrival_ts=TIME, payload=STRING),
)
SEEN_KEYS = Table("remembered_keys", schema(_KEY, since=TIME))


def start_recent_dedup(
    bus: DataFrame,
    store: Store,
    every: str | None = None,
    memory: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Append each valid event to ``RECENT_EVENTS`` unless its key is still in ``SEEN_KEYS``.

    ``memory`` is the state TTL: a key is retained at least that long after it is emitted, and a
    duplicate arriving after expiry is emitted again. Expiry uses the maximum arrival time seen,
    because payload timestamps mix purchase times with future deadlines. Among duplicates within
    a batch, the earliest arrival is emitted.
    """
    events = valid_events(bus).select(*RECENT_EVENTS.schema.names)
    return start_transactional_sink(
        events, store, partial(_emit_unseen_events, memory), every
    )


def _emit_unseen_events(
    memory: timedelta, change: Transaction, events: DataFrame
) -> None:
    metadata = change.notes(SEEN_KEYS)
    seen_keys = change.read(SEEN_KEYS)
    max_arrival_ts = F.lit(metadata.get("clock")).cast(TIME)
    first_event = F.min(F.struct("arrival_ts", "sequence_number", "payload")).alias(
        "first"
    )
    batch_keys = materialize(
        events.groupBy(*EVENT_KEY).agg(first_event, F.max("arrival_ts").alias("last"))
    )

    join_condition = [
        batch_keys[name].eqNullSafe(seen_keys[name]) for name in EVENT_KEY
    ]
    unseen = batch_keys.join(seen_keys, join_condition, "left_anti").select(
        *EVENT_KEY, "first.*"
    )
    ttl_start = F.greatest("arrival_ts", max_arrival_ts)
    emitted = change.append(RECENT_EVENTS, unseen).withColumn("since", ttl_start)

    metadata["clock"] = batch_keys.agg(
        F.greatest(F.max("last"), max_arrival_ts).cast("string")
    ).first()[0]
    is_within_ttl = F.col("since") >= F.lit(metadata["clock"]).cast(TIME) - memory
    change.replace(
        SEEN_KEYS, seen_keys.union(emitted.to(seen_keys.schema)).where(is_within_ttl)
    )
