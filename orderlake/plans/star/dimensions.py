"""Dimension loads. Each load reads the existing table and commits a new version."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.dedup import last_per_key
from orderlake.plans.schedule import (
    LOAD_DATES,
    Dates,
    Load,
    backfill,
    get_unprocessed_rows,
)
from orderlake.sources.lake import open_lake
from orderlake.sources.store import Transaction
from orderlake.warehouse import dimensions, tables
from orderlake.warehouse.arrivals import Tracked
from orderlake.warehouse.dimensions import CUSTOMER, PRODUCT
from orderlake.warehouse.staged import Staged


def load_dim_customer(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    dates: Dates = LOAD_DATES,
) -> DataFrame:
    """Load the SCD Type 2 customer dimension from all staged rows, tracking city and state."""

    def apply_load(txn: Transaction, staged: Tracked, load: Load) -> None:
        CUSTOMER.load(txn, staged.customers, load.day)

    return backfill(spark, data_dir, lake_dir, tables.DIM_CUSTOMER, apply_load, dates)


def load_dim_product(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    dates: Dates = LOAD_DATES,
) -> DataFrame:
    """Load the SCD Type 2 product dimension from all staged rows, tracking category."""

    def apply_load(txn: Transaction, staged: Tracked, load: Load) -> None:
        PRODUCT.load(txn, staged.products, load.day)

    return backfill(spark, data_dir, lake_dir, tables.DIM_PRODUCT, apply_load, dates)


def dim_product_upsert(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    dates: Dates = LOAD_DATES,
) -> DataFrame:
    """Upsert batches into the product dimension: SCD Type 2 for category, Type 1 for measures."""

    def apply_load(txn: Transaction, staged: Tracked, load: Load) -> None:
        batch = get_unprocessed_rows(txn, tables.DIM_PRODUCT, staged, "products")
        PRODUCT.upsert(txn, last_per_key(batch, ["product_id"], "load_seq"), load.day)

    return backfill(spark, data_dir, lake_dir, tables.DIM_PRODUCT, apply_load, dates)


def dim_customer_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build location history as contiguous periods, with exactly one current row per customer."""
    with open_lake(spark, lake_dir) as lake:
        with lake.warehouse.change() as txn:
            dimensions.backfill_customer_history(
                txn, Staged(spark, data_dir).daily_customers()
            )
        return lake.warehouse.read(tables.DIM_CUSTOMER_HISTORY).drop("created_at")


def dim_payments(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    dates: Dates = LOAD_DATES[1:],
) -> DataFrame:
    """Load one dimension row per payment type and installment count, in two loads by default."""

    def apply_load(txn: Transaction, staged: Tracked, _: Load) -> None:
        dimensions.load_payment_terms(txn, staged)

    return backfill(spark, data_dir, lake_dir, tables.DIM_PAYMENTS, apply_load, dates)


def dim_date(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the date dimension referenced by the fact tables' date keys."""
    with open_lake(spark, lake_dir) as lake:
        date_dim = dimensions.build_date_dimension(Staged(spark, data_dir).orders)
        return lake.warehouse.replace(tables.DIM_DATE, date_dim)
