"""Tests that streaming output is unaffected by batch boundaries, stops, crashes and restarts."""

from itertools import pairwise
from operator import itemgetter
from pathlib import Path
from threading import Event, Timer

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from orderlake import plans
from orderlake.events.kinds import ITEM, KINDS, ORDER, PAYMENT
from orderlake.sources.bus import bus_path, stream_bus
from orderlake.sources.catalog import Catalog
from orderlake.sources.folder import Folder
from orderlake.streaming import consumer, recent, runner
from orderlake.streaming.deployment import deployed, refresh_from_staging, sync_once
from orderlake.streaming.live import get_live_tables
from orderlake.streaming.recovery import recover_from_archive
from orderlake.streaming.staging import start_staging
from orderlake.warehouse.arrivals import StagingFiles
from orderlake.warehouse.staged import Staged
from orderlake.warehouse.tables import FACT_TRANSACTIONS
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.conftest import configured
from tests.made_up import (
    EdgeCaseGenerator,
    bus_record,
    item_event,
    order_event,
    payment_event,
    write_rows,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class IncrementalBus:
    """A file-based event bus that writes one new Parquet file per ``add`` call."""

    def __init__(self, folder: Path):
        self.data_dir = str(folder)
        self.path = bus_path(self.data_dir)
        self._files = 0

    def add(self, *records: dict) -> None:
        self._files += 1
        temp_file = Path(self.path, "_writing")
        write_rows(temp_file, "bus_records", records)
        temp_file.rename(temp_file.with_name(f"{self._files}.parquet"))


@pytest.fixture
def bus(tmp_path) -> IncrementalBus:
    return IncrementalBus(tmp_path / "data")


def land_dimension_exports(lake) -> None:
    """Write landing CSVs for the customer and product referenced by the synthetic events."""
    for export, line in (
        ("customers", "c1,u1,1,here,QA"),
        ("products", "p1,tools,,,,,,,"),
    ):
        Path(lake.landing(export)).mkdir(parents=True)
        Path(lake.landing(export), "1.csv").write_text(f"header\n{line}\n")


def crash_after_writing(monkeypatch) -> None:
    """Make micro-batches fail after publishing their output but before the checkpoint commit."""
    original_for_each_batch = runner.for_each_batch

    def crashing_for_each_batch(stream, handler):
        def handle_then_crash(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise RuntimeError("made-up crash")

        return original_for_each_batch(stream, handle_then_crash)

    monkeypatch.setattr(runner, "for_each_batch", crashing_for_each_batch)


@pytest.mark.parametrize(
    "query",
    [
        plans.stream_consumer,
        plans.stream_orders,
        plans.stream_items,
        plans.stream_payments,
        plans.stream_event_counts,
        plans.stream_key_sessions,
        plans.stream_sliding_payments,
        plans.stream_category_sales,
        plans.stream_latest_order_status,
        plans.stream_status_transitions,
        plans.stream_order_milestones,
        plans.stream_order_balance,
        plans.stream_order_payment_join,
        plans.stream_dedup_bounded,
    ],
)
def test_stream_recovers_from_stop_and_crash(spark, lake, bus, monkeypatch, query):
    edge_cases = EdgeCaseGenerator(seed=1).tables()
    write_rows(
        f"{bus.data_dir}/stg_products.parquet",
        "stg_products",
        edge_cases["stg_products"],
    )
    records = sorted(edge_cases["bus_records"], key=itemgetter("sequence_number"))
    first, second, third = (
        records[a:b][::-1] for a, b in pairwise([0, 60, 200, len(records)])
    )

    bus.add(*first)
    query(spark, bus.data_dir, lake.root)
    bus.add(*second)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        crash_after_writing(patch)
        query(spark, bus.data_dir, lake.root)
    bus.add(*third)
    assert_matches_sql(query(spark, bus.data_dir, lake.root), query, bus.data_dir)


@pytest.mark.parametrize("failing_step", ["write_new", "move_up"])
def test_crash_during_file_commit_causes_no_data_loss_or_duplicates(
    spark, lake, bus, monkeypatch, failing_step
):
    def fail(*_):
        raise OSError("made-up outage")

    bus.add(bus_record(1, order_event("o1")))
    plans.stream_orders(spark, bus.data_dir, lake.root)
    bus.add(
        bus_record(2, order_event("o2")), bus_record(3, order_event("o1", "shipped"))
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(Folder, failing_step, fail)
        plans.stream_orders(spark, bus.data_dir, lake.root)
    assert lake.read_processed(ORDER).count() == 1
    orders_df = plans.stream_orders(spark, bus.data_dir, lake.root).select(
        "order_id", "order_status"
    )
    assert_same_rows(orders_df, [("o1", "created"), ("o2", "created")])


def test_shared_read_populates_same_tables(spark, lake, data_dirs):
    counts_df = plans.stream_consumer(
        spark, data_dirs["odd"], lake.root, shared_read=True
    )
    assert_matches_sql(counts_df, plans.stream_consumer, data_dirs["odd"])
    for kind in KINDS:
        assert lake.read_processed(kind).where("ingested_at IS NULL").isEmpty()
    partitions = list(Path(lake.processed(ORDER)).glob("purchase_date=*"))
    assert partitions and all(
        len(list(path.glob("*.parquet"))) == 1 for path in partitions
    )
    assert list(Path(lake.processed(ITEM)).glob("*.parquet"))
    with pytest.raises(ValueError, match="begun with shared_read=True"):
        plans.stream_consumer(spark, data_dirs["odd"], lake.root)


def test_streaming_quarantine_matches_batch_quarantine(spark, lake, data_dirs):
    table = get_live_tables(data_dirs["odd"])["bad_events"]
    store = lake.live("bad_events")
    for _ in range(2):
        runner.run(
            table.start(stream_bus(spark, bus_path(data_dirs["odd"])), store, None)
        )
    assert_matches_sql(table.read(store), plans.quarantine_bad_events, data_dirs["odd"])


def test_category_sales_picks_up_products_staged_after_query_start(spark, lake, bus):
    def stage_product(seq: int) -> None:
        product = {
            "load_seq": seq,
            "product_id": f"p{seq}",
            "product_category_name": "tools",
        }
        write_rows(
            f"{bus.data_dir}/stg_products.parquet/{seq}", "stg_products", [product]
        )

    table = get_live_tables(bus.data_dir)["category_sales"]
    store = lake.live("category_sales")
    stage_product(1)
    bus.add(bus_record(1, item_event("o1", product="p2")))
    with runner.running(
        [table.start(stream_bus(spark, bus.path), store, "1 second")]
    ) as [query]:
        query.processAllAvailable()
        stage_product(2)
        bus.add(bus_record(2, item_event("o2", product="p2")))
        query.processAllAvailable()
    sales_df = table.read(store).select("category", "n_items")
    assert_same_rows(sales_df, [("unknown", 1), ("tools", 1)])


def test_sink_failure_stops_consumer_and_propagates_error(
    spark, lake, bus, monkeypatch
):
    original_write = consumer.write_processed

    def fail_on_items(df, kind, path):
        if kind is ITEM:
            raise OSError("made-up full disk")
        original_write(df, kind, path)

    monkeypatch.setattr(consumer, "write_processed", fail_on_items)
    bus.add(bus_record(1, item_event("o1")))
    with pytest.raises(StreamingQueryException, match="made-up full disk"):
        runner.run(consumer.start_consumer(stream_bus(spark, bus.path), lake))
    assert not spark.streams.active


def test_refresh_failure_stops_deployment_and_propagates_error(
    spark, lake, bus, monkeypatch
):
    def fail(_lake, **_options):
        raise OSError("made-up outage")

    monkeypatch.setattr("orderlake.streaming.deployment.refresh_from_staging", fail)
    bus.add()
    with pytest.raises(OSError, match="made-up outage"):
        with deployed(
            stream_bus(spark, bus.path), lake, refresh_seconds=0.1
        ) as deployment:
            deployment.wait()
    assert not spark.streams.active


def test_dedup_state_survives_restart_and_evicts_expired_keys(spark, lake, bus):
    sink = lake.live("recent_events")

    def run_and_count_keys() -> int:
        runner.run(recent.start_recent_dedup(stream_bus(spark, bus.path), sink))
        return sink.read(recent.SEEN_KEYS).count()

    bus.add(*[bus_record(n, order_event("storm"), minute=0) for n in range(30)])
    bus.add(bus_record(30, payment_event("old", number=None), minute=1))
    assert run_and_count_keys() == 2
    bus.add(bus_record(31, order_event("storm"), minute=59))
    bus.add(bus_record(32, order_event("new"), minute=600))
    assert run_and_count_keys() == 1
    bus.add(bus_record(33, payment_event("old", number=None), minute=601))
    for seq in (34, 35):
        bus.add(bus_record(seq, order_event("late"), minute=100))
        run_and_count_keys()
    counts_df = sink.read(recent.RECENT_EVENTS).groupBy("order_id").count()
    assert_same_rows(counts_df, [("storm", 1), ("old", 2), ("new", 1), ("late", 1)])


def test_dedup_removes_duplicates_across_batches_with_bounded_state(spark, lake, bus):
    # One order per minute, each redelivered 50 minutes later.
    arrivals = sorted(
        (minute + delay, f"o{minute}") for minute in range(1500) for delay in (0, 50)
    )
    records = [
        bus_record(n, order_event(key), minute)
        for n, (minute, key) in enumerate(arrivals)
    ]
    for offset in range(0, len(records), 500):
        bus.add(*records[offset : offset + 500])
        emitted_df = plans.stream_dedup_bounded(spark, bus.data_dir, lake.root)
        assert lake.live("recent_events").read(recent.SEEN_KEYS).count() <= 61
    assert_same_rows(emitted_df.groupBy("n_emitted").count(), [(1, 1500)])


def test_late_orders_reach_catalog_and_load_into_fact_with_payments(spark, lake, bus):
    def make_order_records(day: int) -> list[dict]:
        events = order_event(f"o{day}", purchased=f"2025-01-0{day}"), item_event(
            f"o{day}"
        )
        return [
            bus_record(day, event)
            for event in (*events, payment_event(f"o{day}", value=day))
        ]

    land_dimension_exports(lake)
    catalog = Catalog(lake, "deployed")
    bus.add(*make_order_records(1))
    with deployed(
        stream_bus(spark, bus.path), lake, "0.2 seconds", 0.1, catalog
    ) as deployment:
        deployment.catch_up()
        assert [
            spark.table(f"deployed.{t}").count() for t in ("orders", "customers")
        ] == [1, 1]
        bus.add(*make_order_records(2))
        deployment.wait_until_quiet()
        assert (
            spark.table("deployed.orders").select("purchase_date").distinct().count()
            == 2
        )
    fact_df = lake.warehouse.read(FACT_TRANSACTIONS)
    assert_same_rows(
        fact_df.select("order_id", "payment_value"), [("o1", 1), ("o2", 2)]
    )
    assert len(list(Path(lake.processed(ITEM)).glob("_*/[!.]*"))) == 1


def test_scheduled_refresh_waits_for_lagging_payments(spark, lake, bus, monkeypatch):
    original_write = consumer.write_processed
    payments_unblocked = Event()

    def delay_payment_writes(df, kind, path):
        if kind is PAYMENT:
            payments_unblocked.wait(60)
        original_write(df, kind, path)

    monkeypatch.setattr(consumer, "write_processed", delay_payment_writes)
    land_dimension_exports(lake)
    events = order_event("o1"), payment_event("o1", value=7), item_event("o1")
    bus.add(*[bus_record(seq, event) for seq, event in enumerate(events)])
    with deployed(stream_bus(spark, bus.path), lake, "0.2 seconds", 0.1) as deployment:
        for table in ("orders", "items", "customers", "products"):
            while getattr(Staged(spark, lake.staging), table).isEmpty():
                runner.await_termination(deployment.streams, 0.2)
        Timer(4, payments_unblocked.set).start()
        deployment.refresh_when_due()
    fact_df = lake.warehouse.read(FACT_TRANSACTIONS)
    assert_same_rows(fact_df.select("order_id", "payment_value"), [("o1", 7)])


def test_items_staged_after_cutoff_are_deferred_to_next_refresh(spark, lake, bus):
    def read_fact():
        return lake.warehouse.read(FACT_TRANSACTIONS).select(
            "order_id", "payment_value"
        )

    def stage_events(*sequenced_events: tuple) -> None:
        bus.add(*[bus_record(*args) for args in sequenced_events])
        runner.run(
            consumer.start_consumer(stream_bus(spark, bus.path), lake, every=None)
        )
        runner.run(start_staging(lake))

    land_dimension_exports(lake)
    stage_events((1, order_event("o1")), (2, item_event("o1")))
    files_at_cutoff = StagingFiles(spark, lake.staging)
    stage_events(
        (3, payment_event("o1", value=1)), (4, order_event("o2")), (5, item_event("o2"))
    )
    refresh_from_staging(lake, whole_star=False, items_as_of=files_at_cutoff)
    assert_same_rows(read_fact(), [("o1", 1)])
    assert refresh_from_staging(lake, whole_star=False)
    assert_same_rows(read_fact(), [("o1", 1), ("o2", None)])


def test_interrupted_recovery_backfills_missing_events_exactly_once(
    spark, lake, bus, monkeypatch
):
    def fail(*_):
        raise OSError("made-up outage")

    land_dimension_exports(lake)
    consumed = [order_event("o1"), item_event("o1"), item_event("o2")]
    missed = [
        order_event("o2"),
        item_event("o1", price=99),
        *[payment_event("o2", None)] * 2,
    ]
    bus.add(*[bus_record(seq, event) for seq, event in enumerate(consumed + missed)])
    stream_df = stream_bus(spark, bus.path)
    runner.run(consumer.start_raw_archive(stream_df, lake))
    sync_once(stream_df.where(F.col("sequence_number") < len(consumed)), lake)
    [original_row] = lake.warehouse.read(FACT_TRANSACTIONS).collect()

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(Folder, "move_up", fail)
        recover_from_archive(lake)
    for _ in range(2):
        recover_from_archive(lake)
    assert [lake.read_processed(kind).count() for kind in KINDS] == [2, 2, 1]
    first, second = (
        lake.warehouse.read(FACT_TRANSACTIONS).orderBy("transaction_key").collect()
    )
    assert (first, second.order_id) == (original_row, "o2")


def test_recovery_shuffles_archived_events_once(
    spark, lake, bus, scattered, monkeypatch
):
    shuffle_counts = []
    original_write = consumer.write_processed

    def count_shuffles_and_write(df, *args):
        shuffle_counts.append(
            df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        )
        original_write(df, *args)

    land_dimension_exports(lake)
    events = [
        order_event("o1"),
        item_event("o1"),
        payment_event("o1"),
        item_event("o1", 2),
    ]
    bus.add(*[bus_record(seq, event) for seq, event in enumerate(events)])
    stream_df = stream_bus(spark, bus.path)
    runner.run(consumer.start_raw_archive(stream_df, lake))
    consumed_df = stream_df.where(F.col("sequence_number") < 3)
    runner.run(consumer.start_processed(consumed_df, lake, kind) for kind in KINDS)
    monkeypatch.setattr(consumer, "write_processed", count_shuffles_and_write)
    recover_from_archive(lake)
    assert [lake.read_processed(kind).count() for kind in KINDS] == [1, 2, 1]
    assert shuffle_counts == [1, 1, 1]


def test_raw_archive_and_processed_tables_are_compressed(spark, lake, bus):
    bus.add(*[bus_record(seq, item_event("o1", seq)) for seq in range(500)])
    stream_df = stream_bus(spark, bus.path)
    runner.run(consumer.start_raw_archive(stream_df, lake))
    runner.run(consumer.start_processed(stream_df, lake, ITEM))
    payloads = [row.json_str for row in lake.read_raw().collect()]
    stored_bytes = sum(file.stat().st_size for file in Path(lake.raw).glob("part-*"))
    assert len(set(payloads)) == 500 and 0 < 5 * stored_bytes < sum(map(len, payloads))
    assert {name.split(".")[-2] for name in lake.read_processed(ITEM).inputFiles()} == {
        "zstd"
    }


def test_payment_in_later_batch_marks_order_as_matched(spark, lake, bus):
    def run_join():
        joined_df = plans.stream_order_payment_join(spark, bus.data_dir, lake.root)
        return joined_df.select("order_id", "payment_sequential", "is_matched")

    bus.add(bus_record(1, order_event("o1"), minute=1430))
    assert_same_rows(run_join(), [("o1", None, False)])
    bus.add(bus_record(2, payment_event("o1", 1), minute=1460))
    bus.add(bus_record(3, payment_event("o1", 2), minute=1461))
    assert_same_rows(run_join(), [("o1", 1, True)])


def test_backlog_can_be_processed_one_file_per_batch(spark, lake, bus):
    for seq in range(3):
        bus.add(bus_record(seq, "ping"))
    query = consumer.start_raw_archive(
        stream_bus(spark, bus.path, files_per_batch=1), lake
    )
    runner.run(query)
    assert query.lastProgress.batchId == 2
    bus.add(bus_record(3, ""))
    archive_df = plans.stream_raw_archive(spark, bus.data_dir, lake.root)
    assert_same_rows(
        archive_df.groupBy(F.col("json_str")).count(), [("ping", 3), ("", 1)]
    )
