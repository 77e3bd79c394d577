"""Producer-side ingestion from the three source feeds to the bus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.events.decoding import validate_events, target_table, with_envelope
from orderlake.events.encoding import read_feed_events
from orderlake.events.kinds import KINDS, EventKind
from orderlake.operators.sampling import shuffled_sample
from orderlake.schemas import ENVELOPE_HEADER
from orderlake.session import run_concurrently
from orderlake.sources.bus import publish, read_bus, stream_bus
from orderlake.sources.csv_files import write_feed
from orderlake.sources.lake import Lake, open_lake
from orderlake.sources.tables import read_table, union_all
from orderlake.streaming import runner
from orderlake.streaming.consumer import start_consumer

_SENT_AT = "2025-05-01 00:00:00"


def publish_feed_events(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    sent_at: str = _SENT_AT,
) -> DataFrame:
    """Export the feeds as CSV, publish each row as a keyed JSON event, and return the events."""
    with open_lake(spark, lake_dir) as lake:
        _publish_feeds(lake, data_dir, sent_at)
        return with_envelope(read_bus(spark, lake.bus), *ENVELOPE_HEADER.names).select(
            "partition_key",
            "event_type",
            "event_time",
            "order_id",
            "customer_id",
            "order_status",
            "product_id",
            "seller_id",
            "payload",
        )


def feeds_to_lake(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the feeds to a new lake and consume them.

    Return the sent, rejected, duplicate and stored row counts per feed and order.
    """
    with open_lake(spark, lake_dir) as lake:
        _publish_feeds(lake, data_dir, _SENT_AT)
        runner.run(start_consumer(stream_bus(spark, lake.bus), lake, every=None))
        archive = lake.read_raw().withColumnRenamed("json_str", "payload")
        n_sent = sum(read_table(spark, data_dir, kind.feed).count() for kind in KINDS)
        if (n_archived := archive.count()) != n_sent:
            raise RuntimeError(
                f"{n_sent} feed rows were sent, but {n_archived} are archived"
            )
        stored = union_all(
            lake.read_processed(kind).select(
                F.lit(kind.table).alias("feed"), "order_id"
            )
            for kind in KINDS
        )
    is_valid = F.isnull("reason").alias("is_valid")
    sent = validate_events(archive).select(
        target_table().alias("feed"), "order_id", is_valid
    )
    n_stored = F.count_if(F.isnull("is_valid"))
    return (
        sent.unionByName(stored, allowMissingColumns=True)
        .groupBy("feed", "order_id")
        .agg(
            F.count("is_valid").alias("n_sent"),
            F.count_if(~F.col("is_valid")).alias("n_rejected"),
            (F.count_if("is_valid") - n_stored).alias("n_duplicates"),
            n_stored.alias("n_stored"),
        )
    )


def sample_feed_events(
    spark: SparkSession, data_dir: str, size: int = 50_000
) -> DataFrame:
    """Return a deterministic, shuffled sample of events from all feeds for testing a consumer."""

    def read_event_keys(kind: EventKind) -> DataFrame:
        return read_table(spark, data_dir, kind.feed).select(
            F.lit(kind.event_type).alias("event_type"),
            F.coalesce("order_id", F.lit("")).alias("order_id"),
            F.coalesce(*kind.key[1:], F.lit("")).alias("line_no"),
        )

    return shuffled_sample(union_all(map(read_event_keys, KINDS)), size, "send_order")


def _publish_feeds(lake: Lake, data_dir: str, sent_at: str) -> None:
    paths = {kind: lake.landing(kind.feed) for kind in KINDS}

    def export_feed(kind: EventKind) -> None:
        write_feed(read_table(lake.spark, data_dir, kind.feed), paths[kind])

    run_concurrently(lake.spark, export_feed, KINDS)
    publish(read_feed_events(lake.spark, paths, sent_at), lake.bus)
