"""Exactly-once loading of landed Parquet and CSV files into staging tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.events.decoding import to_processed_rows
from orderlake.events.kinds import KINDS, EventKind
from orderlake.plans.schedule import iter_loads
from orderlake.session import run_concurrently
from orderlake.sources.csv_files import write_exports
from orderlake.sources.lake import Lake, open_lake, write_processed
from orderlake.sources.tables import read_table, union_all
from orderlake.streaming import runner, staging
from orderlake.streaming.sinks import FileSink
from orderlake.streaming.staging import CUSTOMER_EXPORT, EXPORTS, PRODUCT_EXPORT, Export

_CAPTURED_LINES = {CUSTOMER_EXPORT: "customer_csv", PRODUCT_EXPORT: "product_csv"}


def stage_processed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally land and stage orders, items and payments, returning metrics for each load.

    An extra load runs after the last batch and finds no new files.
    """
    with open_lake(spark) as lake:

        def run_load(kind: EventKind, load_no: int) -> DataFrame:
            runner.run(staging.start_processed_copy(lake, kind))
            return _staging_metrics(lake, kind, load_no)

        def load_incrementally(kind: EventKind) -> DataFrame:
            load_metrics = []
            for load in iter_loads():
                land_processed(lake, data_dir, kind, load.is_new("ingested_at"))
                load_metrics.append(run_load(kind, load.number))
            return union_all([*load_metrics, run_load(kind, len(load_metrics) + 1)])

        metrics = union_all(run_concurrently(spark, load_incrementally, KINDS))
    rows_before = F.lag("rows_total", default=0).over(
        Window.partitionBy("table_name").orderBy("load_no")
    )
    return metrics.withColumn("rows_added", F.col("rows_total") - rows_before).select(
        "table_name",
        "load_no",
        "rows_added",
        "rows_total",
        "n_orders",
        "last_ingested_at",
    )


def stage_customer_files(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land the customer CSV files and load the valid lines into a typed staging table."""
    return _stage_export_lines(spark, data_dir, lake_dir, CUSTOMER_EXPORT)


def stage_product_files(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land the product CSV files and load the valid lines into a typed staging table."""
    return _stage_export_lines(spark, data_dir, lake_dir, PRODUCT_EXPORT)


def rejected_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer and product CSV lines rejected by staging, for reporting upstream."""
    with open_lake(spark) as lake:

        def stage_and_read_rejects(export: Export) -> DataFrame:
            land_export(lake, data_dir, export)
            runner.run(staging.start_export_copy(lake, export))
            lines = staging.read_rejected_lines(lake, export)
            return lines.select(F.lit(export.name).alias("export"), "*")

        return union_all(run_concurrently(spark, stage_and_read_rejects, EXPORTS))


def land_processed(
    lake: Lake, data_dir: str, kind: EventKind, wave: Column | None = None
) -> None:
    """Restore a staged table to the processed zone, optionally filtered by ``wave``."""
    rows = to_processed_rows(read_table(lake.spark, data_dir, kind.staging_table), kind)
    write_processed(
        rows if wave is None else rows.where(wave), kind, lake.processed(kind)
    )


def land_export(
    lake: Lake, data_dir: str, export: Export, merged_as: str | None = None
) -> None:
    """Write an export's captured lines to CSV files in its landing directory, once per lake."""
    lines = read_table(lake.spark, data_dir, _CAPTURED_LINES[export])
    write = partial(write_exports, schema=export.file_schema, merged_as=merged_as)
    FileSink(lake.spark, lake.landing(export.name), write).add(lines, 0)


def land_exports(lake: Lake, data_dir: str) -> None:
    """Land each export as a single file so that line order determines the latest row per ID."""
    run_concurrently(
        lake.spark, lambda e: land_export(lake, data_dir, e, f"{e.name}.csv"), EXPORTS
    )


def _stage_export_lines(
    spark: SparkSession, data_dir: str, lake_dir: str | None, export: Export
) -> DataFrame:
    with open_lake(spark, lake_dir) as lake:
        land_export(lake, data_dir, export)
        runner.run(staging.start_export_copy(lake, export))
        staged = staging.read_staged_export(lake, export)
        return staged.select("file_name", *export.file_schema.names)


def _staging_metrics(lake: Lake, kind: EventKind, load_no: int) -> DataFrame:
    """Compute metrics over the table's current files; the DataFrame ignores files added later."""
    return read_table(lake.spark, lake.staging, kind.staging_table).agg(
        F.lit(kind.table).alias("table_name"),
        F.lit(load_no).alias("load_no"),
        F.count("*").alias("rows_total"),
        F.count_distinct("order_id").alias("n_orders"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
