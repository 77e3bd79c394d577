"""Tests for PII erasure on a deployed lake. All customer data is synthetic."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderlake.cli import main
from orderlake.retention import erase_inactive_customer_pii
from orderlake.schemas import CUSTOMER_FILE
from orderlake.sources.catalog import Catalog
from orderlake.sources.folder import Folder
from orderlake.sources.tables import table_path
from orderlake.streaming import runner
from orderlake.streaming.staging import (
    CUSTOMER_EXPORT,
    rewrite_staged_export,
    start_export_copy,
)
from orderlake.warehouse.arrivals import Tracked
from orderlake.warehouse.dimensions import CUSTOMER, backfill_customer_history
from orderlake.warehouse.staged import Staged
from orderlake.warehouse.tables import DIM_CUSTOMER
from tests.comparing import assert_same_rows
from tests.made_up import write_rows

# Rows are staged with today's load date, so only the order in `shop` keeps a customer active.
RETENTION_CUTOFF = date(2200, 1, 1)
ACTIVE_CUSTOMER = ("buyer", "u1", 1, "here", "QA")
ERASED_CUSTOMER = ("gone", None, None, None, "QB")


def land_export(lake, filename: str, *lines: str) -> None:
    Path(lake.landing("customers")).mkdir(parents=True, exist_ok=True)
    temp_file = Path(lake.landing("customers"), "_writing")
    temp_file.write_text("\n".join([",".join(CUSTOMER_FILE.names), *lines]))
    temp_file.rename(temp_file.with_name(filename))


def stage_customers(lake) -> None:
    runner.run(start_export_copy(lake, CUSTOMER_EXPORT))


def load(lake, day: int) -> None:
    staged = Tracked.of(Staged(lake.spark, lake.staging))
    with lake.warehouse.change() as txn:
        CUSTOMER.load_latest(txn, staged, date(2025, 1, day))


def read_staged_customers(lake):
    return Staged(lake.spark, lake.staging).customers.select(*CUSTOMER_FILE.names)


@pytest.fixture
def shop(lake):
    order = {
        "order_id": "o1",
        "customer_id": "buyer",
        "purchase_ts": datetime(2200, 1, 1),
    }
    write_rows(table_path(lake.staging, "stg_orders"), "stg_orders", [order])
    land_export(lake, "1.csv", "buyer,u1,1,here,QA", "gone,private,2,private,QB")
    stage_customers(lake)
    return lake


def test_erased_pii_remains_only_in_reported_folders(spark, shop, capsys):
    load(shop, 1)
    land_export(shop, "2.csv", "gone,private,3,private too,QB")
    stage_customers(shop)
    load(shop, 2)
    with shop.warehouse.change() as txn:
        backfill_customer_history(txn, Staged(spark, shop.staging).daily_customers())
    Catalog(shop, "erased_shop").register()
    scd_cols = (
        "customer_key",
        "customer_id",
        "effective_date",
        "expiration_date",
        "is_current",
    )
    versions_before = shop.warehouse.read(DIM_CUSTOMER).select(*scd_cols).collect()

    main(
        [
            "erase",
            f"--active-since={RETENTION_CUTOFF}",
            "--database=erased_shop",
            "--lake",
            shop.root,
        ]
    )
    for folder in capsys.readouterr().out.splitlines():
        assert Path(folder).is_relative_to(shop.root)
        shutil.rmtree(folder)
    for file in Path(shop.root).rglob("part-*.parquet"):
        assert "private" not in str(pq.read_table(file).to_pylist())

    load(shop, 3)
    dim_df = shop.warehouse.read(DIM_CUSTOMER)
    assert_same_rows(dim_df.select(*scd_cols), versions_before)
    for df in (
        dim_df,
        read_staged_customers(shop),
        spark.table("erased_shop.customers"),
    ):
        assert_same_rows(
            df.select(*CUSTOMER_FILE.names),
            [ACTIVE_CUSTOMER, ERASED_CUSTOMER, ERASED_CUSTOMER],
        )


@pytest.mark.parametrize("unwritten", ["_editions", "_manifests"])
def test_interrupted_erasure_can_be_retried(shop, monkeypatch, unwritten):
    original_write_new = Folder.write_new

    def fail_to_publish(folder, name, content):
        if unwritten in (folder / name).removeprefix(shop.root):
            raise OSError("made-up outage")
        return original_write_new(folder, name, content)

    load(shop, 1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(Folder, "write_new", fail_to_publish)
        erase_inactive_customer_pii(shop, RETENTION_CUTOFF)
    assert (
        read_staged_customers(shop).count()
        == shop.warehouse.read(DIM_CUSTOMER).count()
        == 2
    )
    assert len(erase_inactive_customer_pii(shop, RETENTION_CUTOFF)) == 4
    for df in (read_staged_customers(shop), shop.warehouse.read(DIM_CUSTOMER)):
        assert_same_rows(
            df.select(*CUSTOMER_FILE.names), [ACTIVE_CUSTOMER, ERASED_CUSTOMER]
        )


def test_batch_interrupted_before_erasure_is_staged_exactly_once(shop, monkeypatch):
    def fail(*_):
        raise OSError("made-up outage")

    def fail_staging_move(folder, name):
        return (fail if folder.path.startswith(shop.staging) else original_move_up)(
            folder, name
        )

    original_move_up = Folder.move_up
    land_export(shop, "2.csv", "gone,private,3,private too,QB")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(Folder, "move_up", fail_staging_move)
        stage_customers(shop)
    erase_inactive_customer_pii(shop, RETENTION_CUTOFF)
    stage_customers(shop)
    assert_same_rows(
        read_staged_customers(shop), [ACTIVE_CUSTOMER, ERASED_CUSTOMER, ERASED_CUSTOMER]
    )


def test_running_export_copy_fails_after_erasure_without_data_loss(shop):
    with runner.running(
        [start_export_copy(shop, CUSTOMER_EXPORT, "100 milliseconds")]
    ) as queries:
        erase_inactive_customer_pii(shop, RETENTION_CUTOFF)
        land_export(shop, "2.csv", "new,u3,3,there,QC")
        with pytest.raises(StreamingQueryException, match="was replaced"):
            runner.await_termination(queries, 60)
    stage_customers(shop)
    assert_same_rows(
        read_staged_customers(shop),
        [ACTIVE_CUSTOMER, ERASED_CUSTOMER, ("new", "u3", 3, "there", "QC")],
    )


def test_staging_rewrite_aborts_on_concurrent_append(shop):
    def append_during_rewrite(df):
        land_export(shop, "2.csv", "new,u3,3,there,QC")
        stage_customers(shop)
        return df

    with pytest.raises(RuntimeError, match="stop its copy"):
        rewrite_staged_export(shop, CUSTOMER_EXPORT, append_during_rewrite)
    assert read_staged_customers(shop).count() == 3
