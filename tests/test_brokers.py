"""Test broker sources and sinks, using built-in Spark formats in place of the connectors."""

import json
from datetime import datetime

import pytest

from orderlake.cli import main
from orderlake.events.kinds import ITEM
from orderlake.sources.brokers import CONNECTORS, from_kafka, from_kinesis
from orderlake.streaming import runner
from orderlake.streaming.consumer import start_processed
from tests.comparing import assert_same_rows
from tests.conftest import configured
from tests.made_up import bus_record, item_event, write_rows


def test_converts_kafka_messages_to_bus_records(spark, scattered):
    messages_df = spark.sql(
        "SELECT binary('o1') key, binary('{}') value, 7L offset, timestamp_seconds(60) timestamp"
    )
    assert_same_rows(
        from_kafka(messages_df), [(7, datetime(1970, 1, 1, 0, 1), "o1", "{}")]
    )


def test_kinesis_records_are_numbered_in_arrival_order(spark, scattered):
    kinesis_df = spark.range(6).selectExpr(
        "binary(string(id)) AS data",
        "'o1' AS partitionKey",
        "repeat('9', 55) || id AS sequenceNumber",
        "timestamp_millis(1743465600000 + id DIV 2) AS approximateArrivalTimestamp",
    )
    records = sorted(from_kinesis(kinesis_df).collect())
    assert len({record.sequence_number for record in records}) == 6
    assert [int(record.payload) // 2 for record in records] == [0, 0, 1, 1, 2, 2]
    assert records[0][1:3] == (datetime(2025, 4, 1), "o1")


def test_consumer_orders_kinesis_records_by_native_sequence_number(spark, lake):
    records = [
        (
            json.dumps(item_event("o1", price=price)).encode(),
            "o1",
            seq,
            datetime(2025, 4, day),
        )
        for price, seq, day in [(1.0, "9" * 55, 2), (2.0, "1" + "0" * 55, 1)]
    ]
    schema = "data binary, partitionKey string, sequenceNumber string, "
    schema += "approximateArrivalTimestamp timestamp"
    spark.createDataFrame(records, schema).write.parquet(lake.bus)
    bus_stream = from_kinesis(spark.readStream.schema(schema).parquet(lake.bus))
    runner.run(start_processed(bus_stream, lake, ITEM))
    assert lake.read_processed(ITEM).select("price").collect() == [(1.0,)]


@pytest.mark.parametrize(
    ("broker", "columns"),
    [("kafka", ["key", "value"]), ("aws-kinesis", ["partitionKey", "data"])],
)
def test_forwarding_resumes_from_checkpoint(spark, lake, monkeypatch, broker, columns):
    monkeypatch.setitem(CONNECTORS, "parquet", CONNECTORS[broker])
    topic = f"{lake.root}/topic"
    for seq, payload in enumerate(["first", "second"]):
        write_rows(
            f"{lake.bus}/{seq}.parquet", "bus_records", [bus_record(seq, payload)]
        )
        main(
            [
                "forward",
                "parquet",
                f"--option=path={topic}",
                "--once",
                "--lake",
                lake.root,
            ]
        )
    forwarded_df = spark.read.parquet(topic).select(*columns)
    assert_same_rows(forwarded_df, [("unknown", "first"), ("unknown", "second")])


def test_consumer_reads_from_broker(spark, lake, monkeypatch):
    monkeypatch.setitem(CONNECTORS, "parquet", CONNECTORS["kafka"])
    topic = f"{lake.root}/topic"
    message_sql = (
        "SELECT binary('o1') key, binary('ping') value, 7L offset, now() timestamp"
    )
    spark.sql(message_sql).write.parquet(topic)
    source_args = ["--broker=parquet", f"--option=path={topic}"]
    with configured(spark, {"spark.sql.streaming.schemaInference": "true"}):
        main(["consume", *source_args, "--once", "--lake", lake.root])
    assert_same_rows(lake.read_raw(), [("ping",)])
