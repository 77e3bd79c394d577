"""Enforce the retention policy for customer PII."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.star.dimensions import load_dim_customer
from orderlake.retention import (
    get_active_customers,
    erase_inactive_customer_pii,
    with_inactive_flag,
)
from orderlake.schemas import CUSTOMER_FILE
from orderlake.sources.lake import Lake, open_lake
from orderlake.sources.tables import current_path, read_table
from orderlake.streaming.sinks import FileSink
from orderlake.warehouse.staged import Staged
from orderlake.warehouse.tables import DIM_CUSTOMER

log = logging.getLogger(__name__)


def erase_lapsed_customers(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    active_since: date = date(2024, 7, 1),
) -> DataFrame:
    """Erase inactive customers' PII from staging and the dimension, then return the rows of both.

    A lake with no customer dimension is first seeded with customers and orders from ``data_dir``.
    Superseded directories are logged and still contain the PII until their owner deletes them.
    """

    def label_rows(df: DataFrame, table: str, date_col: str) -> DataFrame:
        labels = F.lit(table).alias("table_name"), F.col(date_col).alias("row_date")
        return df.select(*labels, *CUSTOMER_FILE.names)

    with open_lake(spark, lake_dir) as lake:
        if not lake.warehouse.snapshot().folders(DIM_CUSTOMER):
            _initialize_lake(lake, data_dir)
        log.warning(
            "to be removed: %s",
            " ".join(erase_inactive_customer_pii(lake, active_since)),
        )
    staged = label_rows(
        read_table(spark, lake.staging, "stg_customers"), "stg_customers", "load_date"
    )
    df = staged.union(
        label_rows(lake.warehouse.read(DIM_CUSTOMER), "dim_customer", "effective_date")
    )
    active_ids = get_active_customers(Staged(spark, lake.staging), active_since)
    return with_inactive_flag(df, active_ids).select(
        *df.columns, F.col("has_lapsed").alias("is_erased")
    )


def _initialize_lake(lake: Lake, data_dir: str) -> None:
    spark = lake.spark
    for table in ("stg_customers", "stg_orders"):
        target_path = current_path(spark, lake.staging, table)
        sink = FileSink(spark, target_path, lambda df, path: df.write.parquet(path))
        sink.add(read_table(spark, data_dir, table), "captured")
    load_dim_customer(spark, lake.staging, lake.root)
