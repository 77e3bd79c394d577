"""Test that incremental refreshes reprocess little history without missing any rows."""

import os
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pytest

from orderlake import plans
from orderlake.plans.schedule import LOAD_DATES
from orderlake.schemas import ITEM_KEY
from orderlake.sources.tables import table_path
from orderlake.warehouse import facts
from orderlake.warehouse.arrivals import Tracked
from orderlake.warehouse.dimensions import PRODUCT
from orderlake.warehouse.refresh import is_up_to_date, refresh
from orderlake.warehouse.staged import Staged
from orderlake.warehouse.tables import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDERS,
    FACT_TRANSACTIONS,
)
from tests.made_up import write_rows

START = datetime(2024, 1, 1)
TODAY = date(2025, 1, 1)
HISTORY = [f"old{number}" for number in range(40)]


class IncrementalStaging:
    """Staging area seeded with history and two unmatched items. Each ``add`` appends one file."""

    def __init__(self, lake):
        self._lake = lake
        self.data_dir = lake.staging
        self._numbers = count(1)
        self.add("stg_payments")
        self.add_member("customer", "c1")
        self.add_member("product", "p1")
        self.add("stg_orders", *map(order, HISTORY, count()))
        self.add(
            "stg_items",
            *[make_item(order_id, 1, hour) for hour, order_id in enumerate(HISTORY)],
        )
        self.add(
            "stg_items",
            make_item("no_order", 1, 3),
            make_item("old0", 2, 3, product="not_yet"),
        )

    def add(self, table: str, *rows: dict) -> str:
        file_number = next(self._numbers)
        path = f"{table_path(self.data_dir, table)}/{file_number}.parquet"
        write_rows(path, table, rows)
        os.utime(path, (1000 + file_number, 1000 + file_number))
        return path

    def add_member(self, entity: str, member_id: str, **attributes: str) -> None:
        load_metadata = {"load_seq": next(self._numbers), "load_date": START.date()}
        self.add(
            f"stg_{entity}s", {f"{entity}_id": member_id, **load_metadata, **attributes}
        )

    def now(self) -> Tracked:
        return Tracked.of(Staged(self._lake.spark, self.data_dir))

    def refresh(
        self, deduplicate: bool = True, whole_star: bool = False
    ) -> list[tuple]:
        """Refresh as of ``TODAY`` and return the (order_id, order_item_id) of each new fact row."""
        warehouse = self._lake.warehouse
        before = set(warehouse.read(FACT_TRANSACTIONS).collect())
        refresh(warehouse, self.now(), TODAY, deduplicate, whole_star)
        added = set(warehouse.read(FACT_TRANSACTIONS).collect()) - before
        return sorted((row.order_id, row.order_item_id) for row in added)


def order(order_id: str, hour: int) -> dict:
    ingested_at = START + timedelta(hours=hour)
    return dict(
        order_id=order_id, customer_id="c1", purchase_ts=START, ingested_at=ingested_at
    )


def make_item(order_id: str, line_number: int, hour: int, product: str = "p1") -> dict:
    key = {"order_id": order_id, "order_item_id": line_number}
    return {**key, "product_id": product, "ingested_at": START + timedelta(hours=hour)}


@pytest.fixture
def staging(lake) -> IncrementalStaging:
    return IncrementalStaging(lake)


@pytest.fixture
def orders_joined(monkeypatch) -> list[set]:
    """Record the set of order ids joined by each fact load."""
    joined_ids = []
    original_order_columns = facts.order_columns

    def record_order_ids(*args):
        orders_df = original_order_columns(*args)
        joined_ids.append({row.order_id for row in orders_df.collect()})
        return orders_df

    monkeypatch.setattr(facts, "order_columns", record_order_ids)
    return joined_ids


@pytest.mark.parametrize("deduplicate", [False, True])
def test_incremental_refresh_joins_only_affected_orders(
    lake, staging, orders_joined, deduplicate
):
    assert len(staging.refresh(deduplicate)) == 40
    assert staging.refresh(deduplicate) == []

    # Add a replayed row, a duplicate, a backfilled row, and an unmatched item's late-arriving order.
    staging.add(
        "stg_items",
        make_item("old1", 1, 50),
        *[make_item("old2", 2, 50)] * 2,
        make_item("old3", 2, 1),
    )
    staging.add("stg_orders", order("no_order", hour=50))
    expected_copies = [("old2", 2)] * (1 if deduplicate else 2)
    assert staging.refresh(deduplicate) == [
        ("no_order", 1),
        *expected_copies,
        ("old3", 2),
    ]
    assert orders_joined[-1] == {"no_order", "old2", "old3"}

    before = lake.warehouse.snapshot()
    staging.add_member("product", "not_yet")
    assert staging.refresh(deduplicate) == [("old0", 2)]
    assert orders_joined[-1] == {"old0"}
    after = lake.warehouse.snapshot()
    assert after.folders(DIM_PRODUCT) != before.folders(DIM_PRODUCT)
    assert (after.folders(DIM_CUSTOMER) == before.folders(DIM_CUSTOMER)) == deduplicate

    # Simulate a restored file whose modification time predates the files already processed.
    os.utime(staging.add("stg_items", make_item("old4", 2, hour=1)), (5, 5))
    assert staging.refresh(deduplicate) == [("old4", 2)]


def test_incremental_read_opens_only_new_files(staging):
    watermarks = staging.now().marks
    for path in Path(table_path(staging.data_dir, "stg_items")).iterdir():
        original_stat = path.stat()
        path.write_bytes(bytes(original_stat.st_size))
        os.utime(path, (original_stat.st_atime, original_stat.st_mtime))
    assert staging.now().arrivals("items", watermarks).are_none
    staging.add("stg_items", make_item("new", 1, 50))
    assert [
        row.order_id
        for row in staging.now().arrivals("items", watermarks).rows.collect()
    ] == ["new"]


def test_pending_items_load_after_another_job_upserts_their_product(
    spark, lake, staging
):
    staging.refresh()
    with lake.warehouse.change() as transaction:
        product_df = staging.now().products.replace("p1", "not_yet")
        PRODUCT.upsert(transaction, product_df, TODAY)
    assert staging.refresh() == [("old0", 2)]


def test_new_rows_are_detected_after_staging_compaction(spark, lake, staging, tmp_path):
    for _ in range(8):
        staging.add("stg_items", make_item("old1", 1, 50))
    staging.refresh()
    staging.add("stg_items", make_item("old5", 2, hour=1))
    deduplicated_dir = str(tmp_path / "repaired")
    plans.staging_dedup(spark, staging.data_dir, deduplicated_dir)
    assert plans.staging_dedup(spark, deduplicated_dir).where("n_removed > 0").isEmpty()

    staging.data_dir = deduplicated_dir
    assert not is_up_to_date(lake.warehouse.snapshot(), staging.now(), whole_star=False)
    assert staging.refresh() == [("old5", 2)]


def test_refresh_rejects_date_before_last_refresh(lake, staging):
    staging.refresh()
    with pytest.raises(ValueError, match="cannot refresh as of 2024-12-31"):
        refresh(lake.warehouse, staging.now(), TODAY - timedelta(1))


@pytest.mark.parametrize(
    "query", [plans.load_fact_transactions, plans.assign_surrogate_keys]
)
def test_completed_backfill_requires_later_load_date_for_new_rows(
    spark, lake, staging, query
):
    def load_item_keys(*dates: date) -> set:
        return set(
            query(spark, staging.data_dir, lake.root, dates).select(*ITEM_KEY).collect()
        )

    loaded_keys = load_item_keys(TODAY)
    assert load_item_keys(TODAY) == loaded_keys
    staging.add("stg_items", make_item("old5", 2, hour=1))
    with pytest.raises(ValueError, match="staging has changed"):
        load_item_keys(TODAY)
    assert load_item_keys(TODAY, LOAD_DATES[-1]) == loaded_keys | {("old5", 2)}


def test_refresh_writes_only_changed_customer_and_order_rows(spark, lake, staging):
    staging.add_member("customer", "unmoved")
    for line_number, city in enumerate(["first", "second", "third"], 2):
        staging.add_member("customer", "c1", customer_city=city)
        staging.add("stg_items", make_item("old7", line_number, hour=50))
        staging.refresh(whole_star=True)
    snapshot = lake.warehouse.snapshot()
    latest_dirs = (snapshot.folders(table)[-1] for table in (DIM_CUSTOMER, FACT_ORDERS))
    customers_df, orders_df = map(spark.read.parquet, latest_dirs)
    customer_versions = sorted(
        customers_df.select("customer_city", "is_current").collect()
    )
    assert customer_versions == [("second", False), ("third", True)]
    assert orders_df.select("order_id", "n_items").collect() == [("old7", 4)]
    assert (
        snapshot.read(DIM_CUSTOMER).count(),
        snapshot.read(FACT_ORDERS).count(),
    ) == (4, len(HISTORY))
