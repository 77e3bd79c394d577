"""Erase inactive customers' PII from staging and from all dimension history.

Rows and keys are preserved, so facts still join to their customers and reports by state do not
change. Affected tables are rewritten to new directories, which later reads and loads use. No job
in this library deletes stored files: **the PII remains on disk until the lake's owner deletes the
directories returned by** ``erase_inactive_customer_pii``. Landed CSV files and quarantined lines
are not covered and need their own retention policy.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.times import is_before
from orderlake.operators.joins import lookup
from orderlake.sources.lake import Lake
from orderlake.sources.tables import TableVersions
from orderlake.sources.workspace import materialize, scratch_scope
from orderlake.streaming.staging import CUSTOMER_EXPORT, rewrite_staged_export
from orderlake.warehouse import inferred
from orderlake.warehouse.staged import Staged
from orderlake.warehouse.tables import DIM_CUSTOMER, DIM_CUSTOMER_HISTORY

PERSONAL_COLUMNS = ("customer_unique_id", "customer_zip_code_prefix", "customer_city")
_DIMENSIONS = (
    DIM_CUSTOMER,
    DIM_CUSTOMER_HISTORY,
    inferred.DIMENSIONS["customer"].table,
)


def erase_inactive_customer_pii(lake: Lake, active_since: date) -> list[str]:
    """Set ``PERSONAL_COLUMNS`` to null for customers not returned by ``get_active_customers``.

    Returns the superseded directories, which still contain the PII. Stop the staging copy jobs and
    the refresh first. Staging is committed before the dimensions, so if a run fails in between,
    later loads cannot restore erased values and the run is safe to retry.
    """
    snapshot = lake.warehouse.snapshot()
    dimensions = {table.name: table for table in _DIMENSIONS if snapshot.folders(table)}
    with scratch_scope(), lake.warehouse.change() as txn:

        def erase_pii(customers: DataFrame) -> DataFrame:
            active_ids = materialize(
                get_active_customers(Staged(lake.spark, lake.staging), active_since)
            )
            for table in dimensions.values():
                txn.replace(
                    table,
                    table.layout(_nullify_inactive_pii(txn.read(table), active_ids)),
                )
            return _nullify_inactive_pii(customers, active_ids)

        rewrite_staged_export(lake, CUSTOMER_EXPORT, erase_pii)

    staging_dirs = TableVersions(
        lake.spark, lake.staging, CUSTOMER_EXPORT.staging_table
    ).superseded()
    warehouse_dirs = lake.warehouse.retired_folders()
    return [
        *staging_dirs,
        *(path for path in warehouse_dirs if path.split("/")[-2] in dimensions),
    ]


def get_active_customers(staged: Staged, since: date) -> DataFrame:
    """Return distinct IDs of customers with a purchase or a staged row on or after ``since``."""
    buyer_ids = staged.orders.where(~is_before("purchase_ts", since)).select(
        "customer_id"
    )
    loaded_ids = staged.customers.where(~is_before("load_date", since)).select(
        "customer_id"
    )
    return buyer_ids.union(loaded_ids).dropna().distinct()


def with_inactive_flag(df: DataFrame, active_ids: DataFrame) -> DataFrame:
    """Add ``has_lapsed``, which is true when ``customer_id`` is null or not in ``active_ids``."""
    flagged = active_ids.withColumn("has_lapsed", F.lit(False))
    return lookup(df, flagged, "customer_id").fillna(True, "has_lapsed")


def _nullify_inactive_pii(df: DataFrame, active_ids: DataFrame) -> DataFrame:
    masked_cols = {
        name: F.when(~F.col("has_lapsed"), F.col(name)) for name in PERSONAL_COLUMNS
    }
    return (
        with_inactive_flag(df, active_ids).withColumns(masked_cols).select(*df.columns)
    )
