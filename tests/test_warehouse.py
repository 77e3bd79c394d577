"""Tests for dimension and fact loads on small datasets with hand-computed expected results."""

import json
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake import plans
from orderlake.operators import versioning
from orderlake.operators.dedup import last_per_key
from orderlake.plans.schedule import LOAD_DATES
from orderlake.warehouse import facts, inferred, refresh, tables
from orderlake.warehouse.dimensions import CUSTOMER, PRODUCT
from orderlake.warehouse.staged import Staged
from orderlake.warehouse.writing import (
    ConstraintError,
    append_keyed_rows,
    check_foreign_keys,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import item_event, order_event, payment_event, write_tables

DAY_1, DAY_2, DAY_3 = (date(2018, 1, day) for day in (1, 2, 3))
OPEN_END_DATE = date(9999, 12, 31)
EARLY = datetime(2017, 12, 1)
LATE = datetime(2018, 1, 1, 12)


def load_customers(lake, load_date, *rows):
    staged_df = lake.spark.createDataFrame(
        rows,
        "customer_id string, customer_city string, customer_state string, "
        "customer_zip_code_prefix long",
    )
    with lake.warehouse.change() as txn:
        CUSTOMER.load(txn, staged_df, load_date)
    return lake.warehouse.read(tables.DIM_CUSTOMER)


@pytest.fixture
def shop(tmp_path) -> str:
    """Stage data where o2's customer and the payment for o1's second item miss the first load."""
    order_items = [("o1", 1, 10.5), ("o1", 2, 20.0), ("o2", 1, 7.0), ("orphan", 1, 1.0)]
    return write_tables(
        tmp_path / "shop",
        stg_orders=[
            {
                "order_id": order,
                "customer_id": customer,
                "purchase_ts": EARLY,
                "ingested_at": EARLY,
            }
            for order, customer in [("o1", "c1"), ("o2", "c2")]
        ],
        stg_items=[
            dict(
                order_id=order,
                order_item_id=n,
                product_id="p1",
                price=price,
                ingested_at=EARLY,
            )
            for order, n, price in order_items
        ],
        stg_payments=[
            {
                "order_id": "o1",
                "payment_sequential": n,
                "payment_value": value,
                "ingested_at": ts,
            }
            for n, value, ts in [(1, 30.5, EARLY), (2, 4.0, LATE), (3, 1.0, EARLY)]
        ],
        stg_customers=[
            {
                "load_seq": n,
                "load_date": ts.date(),
                "customer_id": customer,
                "customer_city": city,
            }
            for n, ts, customer, city in [
                (1, EARLY, "c1", "here"),
                (2, LATE, "c2", "here"),
                (3, LATE, "c1", "there"),
            ]
        ],
        stg_products=[{"load_seq": 1, "load_date": EARLY.date(), "product_id": "p1"}],
    )


def test_only_tracked_column_changes_create_scd2_version(lake):
    before = [("c1", "a", "X", 1), ("c2", None, "Y", 2), ("c3", "c", "Z", 3)]
    after = [
        ("c1", "b", "X", 1),
        ("c2", "", "Y", 2),
        ("c3", "c", "Z", 99),
        ("c4", "d", "X", 4),
    ]
    day1_df = load_customers(lake, DAY_1, *before)
    day2_df = load_customers(lake, DAY_2, *after)
    columns = ["customer_id", "customer_city", "customer_zip_code_prefix"]
    assert_same_rows(
        day2_df.select(*columns, "effective_date", "expiration_date", "is_current"),
        [
            ("c1", "a", 1, DAY_1, DAY_1, False),
            ("c1", "b", 1, DAY_2, OPEN_END_DATE, True),
            ("c2", None, 2, DAY_1, OPEN_END_DATE, True),
            ("c3", "c", 3, DAY_1, OPEN_END_DATE, True),
            ("c4", "d", 4, DAY_2, OPEN_END_DATE, True),
        ],
    )
    stable_cols = ["customer_key", "customer_id", "created_at"]
    assert set(day1_df.select(*stable_cols).collect()) < set(
        day2_df.select(*stable_cols).collect()
    )


def test_conflicting_staged_rows_are_reinserted_on_every_load(lake):
    old_row = ("c1", "a", "X", 1)
    new_row = ("c1", "b", "X", 1)
    loads = [(DAY_1, old_row), (DAY_2, old_row, new_row), (DAY_3, old_row, new_row)]
    dim_snapshots = [load_customers(lake, *load) for load in loads]
    assert [dim_df.count() for dim_df in dim_snapshots] == [1, 3, 5]
    assert dim_snapshots[-1].where("is_current").count() == 2


def test_version_replaced_on_effective_date_has_empty_validity_range(lake):
    load_customers(lake, DAY_2, ("c1", "a", "X", 1))
    expired_df = load_customers(lake, DAY_2, ("c1", "b", "X", 1)).where(
        "NOT is_current"
    )
    assert_same_rows(
        expired_df.select("effective_date", "expiration_date"), [(DAY_2, DAY_1)]
    )


def test_refresh_loads_late_arriving_dimensions_and_preserves_existing_facts(
    spark, lake, shop
):
    def read_fact():
        return refresh.join_fact_to_dimensions(lake.warehouse.snapshot()).select(
            "order_id", "order_item_id", "payment_value", "customer_city", "loaded_on"
        )

    refresh.refresh(
        lake.warehouse, Staged(spark, shop, before=DAY_1), DAY_1, deduplicate=True
    )
    first_load = [
        ("o1", 1, Decimal("30.50"), "here", DAY_1),
        ("o1", 2, None, "here", DAY_1),
    ]
    assert_same_rows(read_fact(), first_load)
    for load_date in (DAY_2, DAY_3):
        refresh.refresh(
            lake.warehouse, Staged(spark, shop), load_date, deduplicate=True
        )
        assert_same_rows(read_fact(), [*first_load, ("o2", 1, None, "here", DAY_2)])
    log_df = lake.warehouse.read(tables.REFRESH_LOG)
    assert_same_rows(
        log_df.where("table_name = 'dim_customer'").drop("table_name"),
        [(DAY_1, 1, 0, 1), (DAY_2, 2, 1, 3), (DAY_3, 0, 0, 3)],
    )


def test_refresh_is_atomic_and_idempotent(spark, lake, shop, monkeypatch):
    def fail(*_):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(refresh, "load_transactions", fail)
        refresh.refresh(lake.warehouse, Staged(spark, shop), DAY_2)
    assert all(lake.warehouse.read(table).isEmpty() for table in refresh.CORE_TABLES)
    for _ in range(2):
        refresh.refresh(lake.warehouse, Staged(spark, shop), DAY_2)
        assert [
            lake.warehouse.read(table).count() for table in refresh.CORE_TABLES
        ] == [3, 1, 5]


def test_interrupted_backfill_resumes_from_failed_load(
    spark, lake, data_dirs, monkeypatch
):
    attempted_dates = []
    original_expire_and_insert = versioning.expire_and_insert

    def fail_on_second_call(*args):
        attempted_dates.append(args[-1])
        if len(attempted_dates) == 2:
            raise OSError("made-up outage")
        return original_expire_and_insert(*args)

    monkeypatch.setattr(versioning, "expire_and_insert", fail_on_second_call)
    with pytest.raises(OSError, match="made-up"):
        plans.load_dim_product(spark, data_dirs["odd"], lake.root)
    dim_df = plans.load_dim_product(spark, data_dirs["odd"], lake.root)
    assert_matches_sql(dim_df, plans.load_dim_product, data_dirs["odd"])
    assert attempted_dates == [*LOAD_DATES[:2], *LOAD_DATES[1:]]


def test_files_are_sorted_by_table_sort_keys(spark, lake, data_dirs):
    refresh.refresh(lake.warehouse, Staged(spark, data_dirs["sf0.001"]), DAY_1)
    sort_keys = (["customer_id"], ["product_id"], ["purchase_date_key", "order_id"])
    for table, columns in zip(refresh.CORE_TABLES, sort_keys, strict=True):
        for path in lake.warehouse.read(table).inputFiles():
            keys = pq.read_table(path, columns=columns)
            assert keys.equals(keys.sort_by([(name, "ascending") for name in columns]))


def test_fact_rows_for_each_customer_are_colocated_in_one_file(
    spark, scattered, data_dirs
):
    fact_df = plans.load_fact_transactions(spark, data_dirs["sf0.001"], dates=[DAY_1])
    key_sets = [
        set(pq.read_table(path)["customer_key"].to_pylist())
        for path in fact_df.inputFiles()
    ]
    assert len(key_sets) > 1 and sum(map(len, key_sets)) == len(set().union(*key_sets))


def test_foreign_key_without_dimension_row_is_rejected(spark, lake):
    key = load_customers(lake, DAY_1, ("c1", "a", "X", 1)).first().customer_key
    snapshot = lake.warehouse.snapshot()
    check_foreign_keys(
        snapshot, spark.sql(f"SELECT {key} AS customer_key, NULL AS approved_date_key")
    )
    with pytest.raises(ConstraintError, match="dim_product has no single row"):
        check_foreign_keys(snapshot, spark.sql(f"SELECT {key} AS product_key"))


def test_resolving_inferred_member_preserves_surrogate_key_and_fact_rows(
    spark, lake, shop
):
    def load_and_collect(*dates: date):
        plans.fact_inferred_members(spark, shop, lake.root, dates)
        target_tables = (inferred.FACT, inferred.DIMENSIONS["customer"].table)
        return [sorted(lake.warehouse.read(table).collect()) for table in target_tables]

    fact_rows, customer_rows = load_and_collect(DAY_1, DAY_2)
    [early_fact] = (row for row in fact_rows if row.customer_inferred)
    [member] = (
        row for row in customer_rows if row.customer_key == early_fact.customer_key
    )
    assert (early_fact.order_id, early_fact.loaded_on) == ("o2", DAY_1)
    assert (member.customer_city, member.is_placeholder, member.filled_on) == (
        "here",
        False,
        DAY_2,
    )
    assert sum(row.customer_id == "c1" for row in customer_rows) == 2
    assert load_and_collect(DAY_3) == [fact_rows, customer_rows]


def test_restatement_corrects_only_rows_in_range_and_is_idempotent(
    spark, lake, tmp_path
):
    events = [order_event("o1", purchased="2023-10-02"), item_event("o1", price=1.005)]
    events += [item_event("o1", price=9), item_event("o1", 2), payment_event("o1", 3)]
    loaded_items = [
        (1, 20231002),
        (1, 20231130),
        (2, 20231001),
        (3, 20231002),
        (None, 20231002),
    ]
    stale = {
        "order_id": "o1",
        "customer_key": 7,
        "product_key": 8,
        "payment_value": Decimal(5),
    }
    data_dir = write_tables(
        tmp_path / "old",
        raw_archive=[
            {"line_id": n, "json_str": json.dumps(e)} for n, e in enumerate(events)
        ],
        loaded_fact=[
            {
                "transaction_key": key,
                "order_item_id": item,
                "purchase_date_key": date_key,
                **stale,
            }
            for key, (item, date_key) in enumerate(loaded_items)
        ],
    )
    for outcome in ("corrected", "unchanged"):
        fact_df = plans.fact_restate_from_replay(spark, data_dir, lake.root).orderBy(
            "transaction_key"
        )
        assert fact_df.select(
            "outcome", "customer_key", "item_price", "payment_value"
        ).collect() == [
            *[(outcome, 7, Decimal("1.01"), None)] * 2,
            *[
                (skip_reason, 7, None, 5)
                for skip_reason in ("outside", "unmatched", "unmatched")
            ],
        ]


def test_payment_merge_attaches_late_payment_and_is_idempotent(spark, lake, shop):
    for load_date, cutoff in [(DAY_1, DAY_1), (DAY_2, None), (DAY_2, None)]:
        with lake.warehouse.change() as txn:
            facts.merge_item_payments(txn, Staged(spark, shop, cutoff), load_date)
    assert_same_rows(
        lake.warehouse.read(tables.FACT_ITEM_PAYMENTS).select(
            "order_id",
            "order_item_id",
            "payment_value",
            "loaded_on",
            "payment_attached_on",
        ),
        [
            ("o1", 1, Decimal("30.50"), DAY_1, DAY_1),
            ("o1", 2, Decimal("4.00"), DAY_1, DAY_2),
            ("o2", 1, None, DAY_1, None),
        ],
    )
    folders = lake.warehouse.snapshot().folders(tables.FACT_ITEM_PAYMENTS)
    assert [spark.read.parquet(folder).count() for folder in folders] == [3, 1, 0]


def test_product_upsert_is_idempotent(spark, lake, data_dirs):
    products_df = Staged(spark, data_dirs["odd"]).products

    def upsert_products(staged_df, load_date):
        with lake.warehouse.change() as txn:
            PRODUCT.upsert(
                txn, last_per_key(staged_df, ["product_id"], "load_seq"), load_date
            )
        return lake.warehouse.read(tables.DIM_PRODUCT).collect()

    upsert_products(products_df.where(F.col("load_date") < date(2024, 9, 1)), DAY_1)
    assert_same_rows(
        upsert_products(products_df, DAY_2), upsert_products(products_df, DAY_2)
    )


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([("b", 1, 2, 2), ("c", 1, 2, 2)], "null or repeated"),
        ([("b", 1, 2, None)], "null or repeated"),
        ([(None, 1, 2, 2)], "order_id is null in 1 rows"),
        ([("b", 1, 2, 1)], "is not new"),
    ],
)
def test_rows_violating_constraints_are_not_committed(spark, lake, rows, complaint):
    def append(rows):
        with lake.warehouse.change() as txn:
            keyed_df = spark.createDataFrame(rows, tables.ITEM_KEYS.schema)
            append_keyed_rows(txn, tables.ITEM_KEYS, keyed_df)

    append([("a", 1, 1, 1)])
    with pytest.raises(ConstraintError, match=complaint):
        append(rows)
    assert lake.warehouse.read(tables.ITEM_KEYS).count() == 1
