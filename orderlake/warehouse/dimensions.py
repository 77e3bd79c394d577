"""Loaders for the customer, product, payment and date dimensions."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.times import date_key, day_of
from orderlake.operators import versioning
from orderlake.operators.dedup import last_per_key
from orderlake.operators.joins import Scope
from orderlake.schemas import PAYMENT_TERMS, TIME
from orderlake.sources.store import Transaction, Snapshot
from orderlake.warehouse import tables
from orderlake.warehouse.arrivals import Tracked
from orderlake.warehouse.writing import (
    ConstraintError,
    append_revisions,
    append_rows,
    replace_rows,
)


@dataclass(frozen=True, eq=False)
class Dimension:
    """An SCD Type 2 dimension: a change in a ``tracked`` column creates a new entity version."""

    table: tables.KeyedTable
    source: str
    entity: str
    tracked: tuple[str, ...]
    renames: Mapping[str, str] = field(default_factory=dict)

    def load(self, change: Transaction, staged: DataFrame, run_date: date) -> None:
        """Expire changed versions, then insert ``staged`` rows for entities with no current row.

        The input is not deduplicated. If an entity has several different rows, each load expires
        and reinserts all of them; pass only its latest row to keep one current version.
        """
        self._apply(versioning.expire_and_insert, change, staged, run_date)

    def load_latest(self, change: Transaction, staged: Tracked, run_date: date) -> None:
        """Incrementally ``load`` the latest staged row of each entity that has new rows."""
        increment = staged.arrivals(self.source, change.notes(self.table).get("seen"))
        if not increment.are_none:
            scope = Scope() if increment.are_all else Scope.of(increment.rows)
            source_df = scope.narrow(getattr(staged, self.source), self.entity)
            latest_df = last_per_key(source_df, [self.entity], "load_seq")
            self._apply(
                versioning.expire_and_insert, change, latest_df, run_date, scope
            )
        change.notes(self.table)["seen"] = staged.marks

    def upsert(self, change: Transaction, latest_df: DataFrame, run_date: date) -> None:
        """Like ``load`` for one row per entity, but untracked columns are updated in place."""
        self._apply(versioning.upsert, change, latest_df, run_date)

    def current_keys(self, snapshot: Snapshot) -> DataFrame:
        return (
            snapshot.read(self.table)
            .where("is_current")
            .select(self.entity, self.table.key)
        )

    def attributes(self, staged: DataFrame) -> DataFrame:
        """Rename staged columns to match the dimension and select those in its schema."""
        staged = staged.withColumnsRenamed(dict(self.renames))
        return staged.select(
            *[name for name in staged.columns if name in self.table.schema.names]
        )

    def _apply(
        self,
        merge_fn: Callable,
        change: Transaction,
        staged: DataFrame,
        run_date: date,
        scope: Scope = Scope(),
    ) -> None:
        existing_df = change.read(self.table, lambda df: scope.narrow(df, self.entity))
        versions = merge_fn(
            existing_df, self.attributes(staged), self.entity, self.tracked, run_date
        )
        append_revisions(change, self.table, versions)
        change.notes(self.table).pop("seen", None)


CUSTOMER = Dimension(
    tables.DIM_CUSTOMER, "customers", "customer_id", ("customer_city", "customer_state")
)
PRODUCT = Dimension(
    tables.DIM_PRODUCT,
    "products",
    "product_id",
    ("product_category_name",),
    tables.PRODUCT_RENAMES,
)


def backfill_customer_history(change: Transaction, daily_customers: DataFrame) -> None:
    """Rebuild all customer versions from one row per customer and load date."""
    versions = versioning.build_scd2_history(
        daily_customers, CUSTOMER.entity, CUSTOMER.tracked, "load_date"
    )
    written_df = replace_rows(change, tables.DIM_CUSTOMER_HISTORY, versions)
    current_counts = written_df.groupBy("customer_id").agg(
        F.count_if("is_current").alias("n_current")
    )
    if violation := current_counts.where(F.col("n_current") != 1).first():
        raise ConstraintError(
            f"customer {violation.customer_id} has {violation.n_current} current rows"
        )


def load_payment_terms(change: Transaction, staged: Tracked) -> None:
    """Insert new combinations of payment type and installments into the payment dimension."""
    metadata = change.notes(tables.DIM_PAYMENTS)
    existing_df = change.read(tables.DIM_PAYMENTS)
    payments = staged.arrivals("payments", metadata.get("seen")).rows
    metadata.update(seen=staged.marks, n_loads=metadata.get("n_loads", 0) + 1)
    terms_df = payments.groupBy(*PAYMENT_TERMS).agg(
        F.min("ingested_at").alias("first_seen_at")
    )
    new_df = terms_df.join(
        existing_df,
        [terms_df[n].eqNullSafe(existing_df[n]) for n in PAYMENT_TERMS],
        "left_anti",
    )
    append_rows(
        change,
        tables.DIM_PAYMENTS,
        new_df.withColumn("load_no", F.lit(metadata["n_loads"])),
    )


def extend_calendar(change: Transaction, staged: Tracked) -> None:
    """Extend the date dimension to cover the dates of newly staged orders."""
    metadata = change.notes(tables.DIM_DATE)
    orders = staged.arrivals("orders", metadata.get("seen")).rows
    calendar_ts = F.col("calendar_date").cast(TIME)
    existing_df = change.read(tables.DIM_DATE).select(calendar_ts.alias("purchase_ts"))
    change.replace(
        tables.DIM_DATE,
        build_date_dimension(orders.unionByName(existing_df, allowMissingColumns=True)),
    )
    metadata["seen"] = staged.marks


def build_date_dimension(orders: DataFrame) -> DataFrame:
    """Build one row per day over the full date range that the facts can reference."""
    timestamp_cols = ["purchase_ts", "approved_ts", "delivered_ts"]
    date_range = F.sequence(
        day_of(F.min(F.least(*timestamp_cols))),
        day_of(F.max(F.greatest(*timestamp_cols))),
    )
    day = F.col("calendar_date")
    return (
        orders.agg(date_range.alias("days"))
        .select(F.explode("days").alias("calendar_date"))
        .select(
            date_key(day).alias("date_key"),
            day,
            F.year(day).alias("calendar_year"),
            F.quarter(day).alias("quarter_no"),
            F.month(day).alias("month_no"),
            F.dayofmonth(day).alias("day_no"),
            (F.weekday(day) + 1).alias("weekday_no"),
            F.weekofyear(day).alias("iso_week"),
            (F.weekday(day) >= 5).alias("is_weekend"),
        )
    )
