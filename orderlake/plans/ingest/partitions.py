"""Catalog registration, range reads and compaction for the date-partitioned processed zone."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial
from itertools import chain
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.events.decoding import to_processed_rows
from orderlake.events.kinds import KINDS, ORDER
from orderlake.functions.times import month_start
from orderlake.plans.ingest.files import land_export, land_processed
from orderlake.plans.schedule import LOAD_DATES, iter_loads
from orderlake.session import run_concurrently
from orderlake.sources.bus import bus_path, stream_bus
from orderlake.sources.catalog import Catalog
from orderlake.sources.lake import Lake, open_lake, write_partitioned
from orderlake.sources.tables import read_table, union_all
from orderlake.sources.workspace import materialize
from orderlake.streaming import runner
from orderlake.streaming.consumer import start_consumer
from orderlake.streaming.staging import EXPORTS, start_export_copy


def catalog_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the processed tables, add files, and query per-partition counts via the catalog."""
    with _registered_lake(spark) as catalog:
        for load in iter_loads(LOAD_DATES[1:]):
            is_new = load.is_new("ingested_at")
            run_concurrently(
                spark,
                partial(land_processed, catalog.lake, data_dir, wave=is_new),
                KINDS,
            )
            catalog.register()
        id_columns = {kind.table: "order_id" for kind in KINDS}
        return _count_by_partition(catalog, id_columns).withColumnRenamed(
            "n_ids", "n_orders"
        )


def live_catalog_sync(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the consumer and CSV loads with catalog sync, and return per-partition table counts."""
    with _registered_lake(spark, lake_dir) as catalog:
        lake = catalog.lake
        bus = stream_bus(spark, bus_path(data_dir))
        run_concurrently(spark, partial(land_export, lake, data_dir), EXPORTS)
        copy_queries = (
            start_export_copy(lake, export, catalog=catalog) for export in EXPORTS
        )
        runner.run(
            chain(start_consumer(bus, lake, every=None, catalog=catalog), copy_queries)
        )
        id_columns = {kind.table: "order_id" for kind in KINDS}
        return _count_by_partition(
            catalog, id_columns | {"customers": "customer_id", "products": "product_id"}
        )


def orders_date_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 10, 7),
    last_day: date = date(2024, 10, 13),
) -> DataFrame:
    """Write orders partitioned by purchase date, then read a date range with partition pruning."""
    with open_lake(spark) as lake:
        land_processed(lake, data_dir, ORDER)
        orders = lake.read_processed(ORDER)
    return orders.where(F.col("purchase_date").between(first_day, last_day)).select(
        "purchase_date",
        "order_id",
        "customer_id",
        "order_status",
        "purchase_ts",
        "delivered_ts",
        "ingested_at",
    )


def compact_order_partitions(
    spark: SparkSession, data_dir: str, closed_before: date = date(2024, 12, 1)
) -> DataFrame:
    """Write orders by ingestion month, compact closed partitions, and return partition stats."""
    with open_lake(spark) as lake:
        _write_by_ingestion_month(
            lake, read_table(spark, data_dir, ORDER.staging_table)
        )
        stats_before = lake.orders.compact(closed_before).withColumnRenamed(
            "n_files", "files_before"
        )
        orders = lake.orders.read("_metadata.file_path")
    stats_after = orders.groupBy("purchase_date").agg(
        (F.col("purchase_date") < closed_before).alias("is_closed"),
        F.count("*").alias("n_rows"),
        F.count_distinct("order_id").alias("n_orders"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count_distinct("file_path").alias("files_after"),
    )
    *columns, files_after = stats_after.columns
    return stats_after.join(stats_before, "purchase_date").select(
        *columns, "files_before", files_after
    )


@contextmanager
def _registered_lake(
    spark: SparkSession, lake_dir: str | None = None
) -> Iterator[Catalog]:
    """Register a lake and yield its catalog.

    With ``lake_dir``, the lake stays registered as ``processed``. Otherwise a new lake is
    registered in a temporary database that is dropped on exit.
    """
    with open_lake(spark, lake_dir) as lake:
        catalog = (
            Catalog(lake) if lake_dir else Catalog(lake, f"processed_{uuid4().hex}")
        )
        catalog.register()
        try:
            yield catalog
        finally:
            if not lake_dir:
                spark.sql(f"DROP DATABASE {catalog.database} CASCADE")


def _count_by_partition(catalog: Catalog, id_columns: dict[str, str]) -> DataFrame:
    """Count rows and distinct IDs per partition, given a mapping of table name to ID column."""

    def count_table(name: str, id_column: str) -> DataFrame:
        partition_columns = ORDER.partition_columns if name == ORDER.table else ()
        day = F.coalesce(*partition_columns, F.lit(None).cast("date"))
        return (
            catalog.lake.spark.table(catalog.name(name))
            .groupBy(*partition_columns)
            .agg(
                F.count("*").alias("n_rows"), F.count_distinct(id_column).alias("n_ids")
            )
            .select(
                F.lit(name).alias("table_name"),
                day.alias("purchase_date"),
                "n_rows",
                "n_ids",
            )
        )

    return materialize(union_all(map(count_table, id_columns, id_columns.values())))


def _write_by_ingestion_month(lake: Lake, orders: DataFrame) -> None:
    """Write staged orders in one pass, partitioned by purchase date and ingestion month."""
    partition_columns = ["purchase_date", "ingested_in"]
    rows = to_processed_rows(orders, ORDER).withColumn(
        "ingested_in", month_start("ingested_at")
    )
    write_partitioned(rows, partition_columns, lake.processed(ORDER))
