"""Live tables for event bus and revenue metrics, each maintained by a ``start_`` function."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from orderlake.events.decoding import invalid_events, valid_events, with_envelope
from orderlake.events.kinds import EVENT_TYPES, ITEM, PAYMENT
from orderlake.functions.money import to_amount, sum_amounts, total_or_zero
from orderlake.functions.text import or_unknown
from orderlake.functions.times import minutes
from orderlake.operators.dedup import last_per_key
from orderlake.operators.joins import lookup, prefilter_by_join_keys
from orderlake.schemas import BIGINT, STRING, TIME, TOTAL, schema
from orderlake.sources.store import Transaction, Store, Table, evenly
from orderlake.streaming.dedup import deduplicate_keep_first
from orderlake.streaming.sinks import (
    cached,
    start_transactional_sink,
    start_upsert_sink,
)
from orderlake.warehouse.staged import Staged

SESSION_GAP_MINUTES = 30


def _make_sum_table(
    name: str, key_cols: Mapping[str, DataType], **sum_cols: DataType
) -> Table:
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*key_cols).agg(
            *[F.sum(c).cast(dtype).alias(c) for c, dtype in sum_cols.items()]
        )

    return Table(name, schema(**key_cols, **sum_cols), merge)


def _aggregate_activity(rows: DataFrame, period: str = "slot") -> DataFrame:
    return rows.groupBy("partition_key", period).agg(
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
        F.sum("n_records").alias("n_records"),
        F.sum("n_bytes").alias("n_bytes"),
    )


EVENT_COUNTS = _make_sum_table(
    "event_counts",
    {"window_start": TIME, "kind": STRING},
    n_events=BIGINT,
    n_bytes=BIGINT,
)
SLIDING_PAYMENTS = _make_sum_table(
    "sliding_payments",
    {"window_start": TIME, "payment_type": STRING},
    n_payments=BIGINT,
    paid_total=TOTAL,
)
CATEGORY_SALES = _make_sum_table(
    "category_sales",
    {"hour_start": TIME, "category": STRING},
    n_items=BIGINT,
    revenue=TOTAL,
)
BAD_EVENTS = Table(
    "bad_events", schema(sequence_number=BIGINT, reason=STRING, payload=STRING)
)
KEY_ACTIVITY = Table(
    "key_activity",
    schema(
        partition_key=STRING,
        slot=TIME,
        first_arrival=TIME,
        last_arrival=TIME,
        n_records=BIGINT,
        n_bytes=BIGINT,
    ),
    _aggregate_activity,
)


def start_event_counts(
    bus: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``EVENT_COUNTS``: records and bytes per event type and 5-minute arrival window."""

    def transform(batch_df: DataFrame) -> DataFrame:
        event_type = F.col("event_type")
        return with_envelope(batch_df, "event_type").select(
            F.window("arrival_ts", "5 minutes")["start"].alias("window_start"),
            F.when(event_type.isin(*EVENT_TYPES), event_type)
            .otherwise("other")
            .alias("kind"),
            F.lit(1).alias("n_events"),
            F.octet_length("payload").alias("n_bytes"),
        )

    return start_upsert_sink(bus, store, EVENT_COUNTS, transform, every)


def start_sliding_payments(
    bus: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``SLIDING_PAYMENTS``: totals by payment type (1-hour window, 15-minute slide)."""
    value_cols = ["arrival_ts", "payment_type", "payment_value"]
    payments = deduplicate_keep_first(
        valid_events(bus, PAYMENT), PAYMENT.key, value_cols
    )

    def transform(batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumn(
            "paid_total", total_or_zero(to_amount("payment_value"))
        ).select(
            F.window("arrival_ts", "1 hour", "15 minutes")["start"].alias(
                "window_start"
            ),
            "payment_type",
            F.lit(1).alias("n_payments"),
            "paid_total",
        )

    return start_upsert_sink(payments, store, SLIDING_PAYMENTS, transform, every)


def start_category_sales(
    bus: DataFrame, store: Store, every: str | None = None, *, data_dir: str
) -> StreamingQuery:
    """Maintain ``CATEGORY_SALES``: hourly sales by the latest category staged in ``data_dir``.

    Products are reloaded for each batch, so the lookup includes those staged after query start.
    """
    items = deduplicate_keep_first(
        valid_events(bus, ITEM), ITEM.key, ["arrival_ts", "product_id", "price"]
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        with cached(batch_df):
            # Pre-aggregate to one row per product and hour so hot keys do not skew the join.
            hourly_sales = batch_df.groupBy(
                F.window("arrival_ts", "1 hour"), "product_id"
            ).agg(F.count("*").alias("n_items"), sum_amounts("price").alias("revenue"))
            staged_products = prefilter_by_join_keys(
                Staged(batch_df.sparkSession, data_dir).products, batch_df, "product_id"
            )
            latest_products = last_per_key(staged_products, ["product_id"], "load_seq")
            category_sales = lookup(hourly_sales, latest_products, "product_id").select(
                F.col("window.start").alias("hour_start"),
                or_unknown("product_category_name").alias("category"),
                "n_items",
                "revenue",
            )
            txn.append(CATEGORY_SALES, CATEGORY_SALES.merge(category_sales))

    return start_transactional_sink(
        items.drop(*ITEM.key, "ingested_at"), store, process_batch, every
    )


def start_bad_events(
    bus: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append every record the consumer rejects to ``BAD_EVENTS``, with the rejection reason."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(BAD_EVENTS, evenly(batch_df))

    return start_transactional_sink(
        invalid_events(bus).select(*BAD_EVENTS.schema.names),
        store,
        process_batch,
        every,
    )


def start_key_activity(
    bus: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``KEY_ACTIVITY``, the source table for ``key_sessions``.

    The table has one row per partition key and tumbling window, sized to the session gap. A key's
    records in one window always share a session, so a hot key is pre-aggregated to a few rows per
    day before any shuffle, and a late record can still merge two sessions.
    """

    def transform(batch_df: DataFrame) -> DataFrame:
        return batch_df.select(
            "partition_key",
            F.window("arrival_ts", f"{SESSION_GAP_MINUTES} minutes")["start"].alias(
                "slot"
            ),
            F.col("arrival_ts").alias("first_arrival"),
            F.col("arrival_ts").alias("last_arrival"),
            F.lit(1).alias("n_records"),
            F.octet_length("payload").alias("n_bytes"),
        )

    return start_upsert_sink(bus, store, KEY_ACTIVITY, transform, every)


def key_sessions(store: Store) -> DataFrame:
    """Return the activity sessions for each partition key, including sessions still open."""
    key_window = Window.partitionBy("partition_key").orderBy("slot")
    gap = F.col("first_arrival") - F.lag("last_arrival").over(key_window)
    sessionized = (
        store.read(KEY_ACTIVITY)
        .withColumn("after_gap", gap > minutes(SESSION_GAP_MINUTES))
        .withColumn("session", F.count_if("after_gap").over(key_window))
    )
    return _aggregate_activity(sessionized, "session").drop("session")
