"""Tests for staging loads, partition pruning, the catalog, compaction and replay."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderlake import plans
from orderlake.events.decoding import to_processed_rows
from orderlake.events.kinds import ITEM, KINDS, ORDER
from orderlake.events.reconciliation import reconcile
from orderlake.events.replay import REPLAYED_TABLES, replay
from orderlake.schemas import CUSTOMER_FILE, ORDERS, TABLES
from orderlake.sources import compaction
from orderlake.sources.catalog import Catalog
from orderlake.sources.lake import Lake, write_processed
from orderlake.sources.tables import table_path
from orderlake.streaming import runner, staging
from orderlake.streaming.staging import CUSTOMER_EXPORT
from tests.comparing import assert_same_rows
from tests.made_up import bus_record, item_event, write_rows, write_tables

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def add_orders(lake, *days: date, copies: int = 1) -> None:
    """Write one file per day, each containing the same order repeated ``copies`` times."""
    orders_df = lake.spark.range(copies).select(
        F.lit("o1").alias("order_id"),
        F.explode(F.lit(list(days)).cast("array<timestamp_ntz>")).alias("purchase_ts"),
        F.lit(MARCH).cast("timestamp_ntz").alias("delivered_ts"),
    )
    write_processed(
        to_processed_rows(orders_df.to(ORDERS), ORDER), ORDER, lake.processed(ORDER)
    )


def count_files_and_rows(lake):
    by_date = lake.orders.read("_metadata.file_path").groupBy("purchase_date")
    return by_date.agg(F.count_distinct("file_path"), F.count("*"))


def test_staging_tables_are_created_with_declared_schemas(spark, lake):
    runner.run(staging.start_staging(lake))
    for name in (name for name in TABLES if name.startswith("stg_")):
        files = Path(table_path(lake.staging, name)).glob("*.parquet")
        assert set(TABLES[name]) <= set(spark.read.parquet(*map(str, files)).schema)


def test_staged_orders_preserve_all_source_columns(spark, lake):
    add_orders(lake, FEBRUARY)
    runner.run(staging.start_processed_copy(lake, ORDER))
    staged_df = spark.read.parquet(table_path(lake.staging, "stg_orders"))
    assert staged_df.columns == ORDER.file_schema.names
    assert_same_rows(
        staged_df.select("purchase_ts", "delivery_days"), [(datetime(2025, 2, 1), 28)]
    )


def test_csv_files_are_staged_exactly_once_in_arrival_order(lake):
    landing_dir = Path(lake.landing("customers"))
    landing_dir.mkdir(parents=True)

    def write_csv(name: str, mtime_days: int, *lines: str) -> None:
        (landing_dir / name).write_bytes(
            "\r\n".join([",".join(CUSTOMER_FILE.names), *lines]).encode()
        )
        os.utime(landing_dir / name, (mtime_days * 86_400, mtime_days * 86_400))

    write_csv("10.csv", 100, "c1,u1,3,third,X", "  ")
    write_csv(
        "9.csv",
        99,
        "c1,u1,001,first,X",
        "",
        "c1,u1,none,bad,X",
        'c1,u1,2,"se,""c""ond",X',
    )
    runner.run(staging.start_export_copy(lake, CUSTOMER_EXPORT))
    write_csv("0.csv", 1, "c1,u1,4,fourth,X", "too,few")
    for _ in range(2):
        runner.run(staging.start_export_copy(lake, CUSTOMER_EXPORT))

    staged_df = staging.read_staged_export(lake, CUSTOMER_EXPORT).orderBy("load_seq")
    assert staged_df.select(
        "file_name", "customer_zip_code_prefix", "customer_city"
    ).collect() == [
        ("9.csv", 1, "first"),
        ("9.csv", 2, 'se,"c"ond'),
        ("10.csv", 3, "third"),
        ("0.csv", 4, "fourth"),
    ]
    assert_same_rows(
        staging.read_rejected_lines(lake, CUSTOMER_EXPORT),
        [("9.csv", "c1,u1,none,bad,X"), ("10.csv", "  "), ("0.csv", "too,few")],
    )


def test_date_range_query_uses_partition_pruning(result_of):
    plan = result_of(plans.orders_date_range, "odd").plan
    assert "DataFilters: []" in plan
    assert ">= 2024-10-07" in plan.partition("PartitionFilters")[2]


def test_reregistering_catalog_discovers_new_partitions_and_files(spark, lake):
    Catalog(lake, "shop").register()
    assert spark.table("shop.orders").isEmpty()
    for days in ([JANUARY], [JANUARY, FEBRUARY], []):
        add_orders(lake, *days)
        Catalog(lake, "shop").register()
    counts_df = spark.sql(
        "SELECT purchase_date, count(*) FROM shop.orders GROUP BY ALL"
    )
    assert_same_rows(counts_df, [(JANUARY, 2), (FEBRUARY, 1)])
    assert {table.tableType for table in spark.catalog.listTables("shop")} == {
        "EXTERNAL"
    }
    with pytest.raises(ValueError, match="not that of this lake"):
        Catalog(Lake(spark, f"{lake.root}/other"), "shop").register()


def test_readers_use_compacted_files_without_missing_late_data(spark, lake):
    catalog = Catalog(lake, "compacted_shop")

    def assert_counts_for_all_readers(*expected: tuple) -> None:
        assert_same_rows(count_files_and_rows(lake), expected)
        for orders_df in (
            lake.read_processed(ORDER),
            spark.table(catalog.name("orders")),
        ):
            by_date = orders_df.withColumn("file", F.input_file_name()).groupBy(
                "purchase_date"
            )
            assert_same_rows(
                by_date.agg(F.count_distinct("file"), F.count("*")), expected
            )

    for _ in range(3):
        add_orders(lake, JANUARY, FEBRUARY, MARCH)
    lake.orders.compact(closed_before=MARCH)
    catalog.register()
    assert_counts_for_all_readers((JANUARY, 1, 3), (FEBRUARY, 1, 3), (MARCH, 3, 3))
    add_orders(lake, JANUARY)
    catalog.show_new_files("orders", [f"purchase_date={JANUARY}"])
    assert_counts_for_all_readers((JANUARY, 4, 4), (FEBRUARY, 1, 3), (MARCH, 3, 3))
    lake.orders.compact(closed_before=date.max)
    catalog.register()
    assert_counts_for_all_readers((JANUARY, 1, 4), (FEBRUARY, 1, 3), (MARCH, 1, 3))


def test_compaction_splits_large_partition_into_multiple_files(lake):
    for _ in range(6):
        add_orders(lake, JANUARY, copies=50)
    file_size = lake.orders.read("_metadata.file_size").first().file_size
    lake.orders.compact(closed_before=MARCH, file_bytes=2 * file_size)
    assert_same_rows(count_files_and_rows(lake), [(JANUARY, 3, 300)])


def test_compaction_is_not_published_on_row_count_mismatch(lake, monkeypatch):
    rewrite = compaction._rewrite
    monkeypatch.setattr(
        compaction, "_rewrite", lambda df, *args: rewrite(df.limit(1), *args)
    )
    for _ in range(2):
        add_orders(lake, JANUARY)
    with pytest.raises(RuntimeError, match="changed its rows by -1"):
        lake.orders.compact(closed_before=MARCH)
    assert_same_rows(count_files_and_rows(lake), [(JANUARY, 2, 2)])


def test_replay_is_idempotent(spark, lake, data_dirs):
    archive_df = plans.stream_raw_archive(spark, data_dirs["odd"])
    store = lake.store("replayed")

    def replay_and_collect():
        replay(archive_df, store)
        return [
            store.read(REPLAYED_TABLES[kind]).drop("ingested_at").collect()
            for kind in KINDS
        ]

    for first, second in zip(replay_and_collect(), replay_and_collect(), strict=True):
        assert first
        assert_same_rows(second, first)
    assert all(
        "/purchase_date=" in path
        for path in store.read(REPLAYED_TABLES[ORDER]).inputFiles()
    )


def test_reconciliation_identifies_inconsistent_layer(spark, lake, tmp_path):
    def make_items(*order_ids: str) -> list[dict]:
        return [{"order_id": order_id, "order_item_id": 1} for order_id in order_ids]

    sent_ids = ["sound", "sound", "repeated", "not_staged", "not_processed"]
    records = [
        bus_record(i, item_event(order_id)) for i, order_id in enumerate(sent_ids)
    ]
    plans.stream_raw_archive(
        spark, write_tables(tmp_path / "data", bus_records=records), lake.root
    )
    for kind in KINDS:
        rows = (
            make_items("sound", "repeated", "not_staged", "not_archived")
            if kind is ITEM
            else []
        )
        write_rows(f"{lake.processed(kind)}/1.parquet", kind.staging_table, rows)
    write_tables(lake.staging, stg_items=make_items("sound", "repeated", "repeated"))
    result_df = reconcile(lake).select("order_id", "verdict")
    assert_same_rows(result_df, [(name, name) for name in {*sent_ids, "not_archived"}])
