"""Queries that stream all bus records into a live table and return its contents.

Given the ``lake_dir`` of an earlier run, each query resumes from that run's checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.bus import bus_path, stream_bus
from orderlake.sources.lake import open_lake
from orderlake.streaming import runner
from orderlake.streaming.live import get_live_tables


def stream_event_counts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count records and bytes per event type in five-minute windows."""
    return _sync_and_read_live_table(spark, data_dir, lake_dir, "event_counts")


def stream_key_sessions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Sessionize events by partition key to expose retry storms and late arrivals."""
    return _sync_and_read_live_table(spark, data_dir, lake_dir, "key_sessions")


def stream_sliding_payments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Sum deduplicated payments by type over one-hour windows sliding every 15 minutes."""
    return _sync_and_read_live_table(spark, data_dir, lake_dir, "sliding_payments")


def stream_category_sales(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate deduplicated item sales by hour and product category."""
    return _sync_and_read_live_table(spark, data_dir, lake_dir, "category_sales")


def stream_latest_order_status(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Track each order's first and latest status."""
    return _sync_and_read_live_table(spark, data_dir, lake_dir, "order_statuses").drop(
        "first_sequence_number"
    )


def stream_status_transitions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Emit a row whenever an order's status changes between consecutive snapshots."""
    return _sync_and_read_live_table(spark, data_dir, lake_dir, "status_transitions")


def stream_order_milestones(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain an accumulating snapshot of each order's milestones and delivery metrics."""
    return _sync_and_read_live_table(spark, data_dir, lake_dir, "order_milestones")


def stream_order_balance(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Track each order's billed amount, paid amount and settlement status."""
    return _sync_and_read_live_table(spark, data_dir, lake_dir, "order_balances")


def stream_order_payment_join(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Join orders to payments that arrived within 30 minutes, keeping unmatched orders."""
    return _sync_and_read_live_table(spark, data_dir, lake_dir, "payment_matches")


def stream_dedup_bounded(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count the rows emitted per key when deduplication state is retained for only one hour."""
    emitted = _sync_and_read_live_table(spark, data_dir, lake_dir, "recent_events")
    return emitted.groupBy("event_type", "order_id", "line_no").agg(
        F.count("*").alias("n_emitted")
    )


def _sync_and_read_live_table(
    spark: SparkSession, data_dir: str, lake_dir: str | None, name: str
) -> DataFrame:
    table = get_live_tables(data_dir)[name]
    with open_lake(spark, lake_dir) as lake:
        runner.run(
            table.start(stream_bus(spark, bus_path(data_dir)), lake.live(name), None)
        )
        return table.read(lake.live(name))
