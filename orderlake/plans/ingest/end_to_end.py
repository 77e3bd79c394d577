"""End-to-end pipelines from bus records and CSV exports to the published star schema."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans.ingest.files import land_exports
from orderlake.sources.bus import bus_path, stream_bus
from orderlake.sources.lake import open_lake
from orderlake.streaming.deployment import deployed, sync_once
from orderlake.warehouse.refresh import join_fact_to_dimensions

_STAR_COLUMNS = (
    "order_id",
    "order_item_id",
    "customer_key",
    "product_key",
    "customer_id",
    "customer_state",
    "product_id",
    "product_category_name",
    "purchase_date_key",
    "approved_date_key",
    "delivered_date_key",
    "order_status",
    "seller_id",
    "payment_type",
    "payment_sequential",
    "payment_installments",
    "item_price",
    "freight_value",
    "payment_value",
    "delivery_days",
    "delivery_delay_days",
)


def bus_to_star_schema(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the consumer, staging load and warehouse refresh in sequence.

    Return one fact row per item, joined to its dimensions.
    """
    with open_lake(spark, lake_dir) as lake:
        land_exports(lake, data_dir)
        sync_once(stream_bus(spark, bus_path(data_dir)), lake, whole_star=False)
        return join_fact_to_dimensions(lake.warehouse.snapshot()).select(*_STAR_COLUMNS)


def continuous_warehouse_sync(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    refresh_seconds: float = 1,
) -> DataFrame:
    """Run all layers concurrently at fixed intervals until idle, then return the fact rows.

    Each refresh waits for all streams to catch up, so items and payments that arrive together
    are matched.
    """
    with open_lake(spark, lake_dir) as lake:
        land_exports(lake, data_dir)
        bus = stream_bus(spark, bus_path(data_dir))
        with deployed(bus, lake, "0.25 seconds", refresh_seconds) as job:
            job.wait_until_quiet()
        return join_fact_to_dimensions(lake.warehouse.snapshot()).select(*_STAR_COLUMNS)
