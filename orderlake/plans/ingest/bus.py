"""Consumer-side ingestion from the bus into the raw and processed zones.

The streaming queries process all available records and return the contents of their sinks. Given
the ``lake_dir`` of an earlier run, they resume from its checkpoints.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.events.decoding import invalid_events, target_table, with_envelope
from orderlake.events.kinds import ITEM, KINDS, ORDER, PAYMENT, EventKind
from orderlake.events.replay import REPLAYED_TABLES, replay
from orderlake.sources.bus import bus_path, read_bus, stream_bus
from orderlake.sources.lake import open_lake
from orderlake.sources.tables import union_all
from orderlake.streaming import runner
from orderlake.streaming.consumer import (
    start_consumer,
    start_processed,
    start_raw_archive,
)
from orderlake.streaming.monitors import BAD_EVENTS


def stream_consumer(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shared_read: bool = False,
) -> DataFrame:
    """Run all four consumer sinks and count processed rows per order and raw rows in total."""
    with open_lake(spark, lake_dir) as lake:
        bus = stream_bus(spark, bus_path(data_dir))
        runner.run(start_consumer(bus, lake, every=None, shared_read=shared_read))
        n_rows = F.count("*").alias("n_rows")
        processed = union_all(
            lake.read_processed(kind).select(
                F.lit(kind.table).alias("sink"), "order_id"
            )
            for kind in KINDS
        )
        raw_count = lake.read_raw().agg(F.lit("raw").alias("sink"), n_rows)
        processed_counts = processed.groupBy("sink", "order_id").agg(n_rows)
        return processed_counts.unionByName(raw_count, allowMissingColumns=True)


def stream_raw_archive(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Archive every payload unmodified for replay and debugging."""
    with open_lake(spark, lake_dir) as lake:
        runner.run(start_raw_archive(stream_bus(spark, bus_path(data_dir)), lake))
        return lake.read_raw()


def stream_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest each order's first valid snapshot with delivery metrics.

    The output is partitioned by purchase date.
    """
    orders = _stream_processed(spark, data_dir, lake_dir, ORDER)
    staged_columns = [name for name in schemas.ORDERS.names if name != "ingested_at"]
    return orders.select(
        *staged_columns, "purchase_date", "delivery_days", "delivery_delay_days"
    )


def stream_items(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the first valid event for each order line."""
    items = _stream_processed(spark, data_dir, lake_dir, ITEM)
    return items.select(
        *ITEM.key,
        "product_id",
        "seller_id",
        "shipping_limit_ts",
        "price",
        "freight_value",
    )


def stream_payments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the first valid event for each payment."""
    return _stream_processed(spark, data_dir, lake_dir, PAYMENT).drop("ingested_at")


def parse_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw envelope fields and target table."""
    return with_envelope(read_bus(spark, bus_path(data_dir))).select(
        "sequence_number",
        *schemas.ENVELOPE_HEADER.names,
        F.when(F.col("data").isNotNull(), F.size("data")).alias("n_data_fields"),
        target_table().alias("route"),
    )


def quarantine_bad_events(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine each invalid record with the first validation rule it fails."""
    with open_lake(spark, lake_dir) as lake:
        rejected = invalid_events(read_bus(spark, bus_path(data_dir)))
        return lake.store("quarantine").replace(BAD_EVENTS, rejected)


def replay_raw_archive(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Archive the bus, rebuild the processed tables from the archive, and return their keys."""
    with open_lake(spark, lake_dir) as lake:
        store = lake.store("replayed")
        replay(stream_raw_archive(spark, data_dir, lake.root), store)

        def read_keys(kind: EventKind, *amount_columns: str) -> DataFrame:
            return store.read(REPLAYED_TABLES[kind]).select(
                *kind.event_key(),
                "n_copies",
                F.coalesce(*amount_columns, F.lit(None).cast("double")).alias("amount"),
            )

        return union_all(
            [
                read_keys(ORDER),
                read_keys(ITEM, "price"),
                read_keys(PAYMENT, "payment_value"),
            ]
        )


def _stream_processed(
    spark: SparkSession, data_dir: str, lake_dir: str | None, kind: EventKind
) -> DataFrame:
    with open_lake(spark, lake_dir) as lake:
        runner.run(start_processed(stream_bus(spark, bus_path(data_dir)), lake, kind))
        return lake.read_processed(kind)
