"""Message broker backends for the event bus. Each needs its Spark connector on the classpath."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderlake.functions.times import to_utc
from orderlake.sources.bus import LONG_SEQUENCE_COLUMN

# Reserve 20 bits to distinguish records that arrive in the same millisecond.
_SEQUENCE_NUMBERS_PER_MILLISECOND = 2**20


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert Kafka messages to bus records.

    All events for an order share a partition, so offsets can be used as sequence numbers.
    """
    return messages.select(
        F.col("offset").alias("sequence_number"),
        to_utc("timestamp").alias("arrival_ts"),
        F.col("key").cast("string").alias("partition_key"),
        F.col("value").cast("string").alias("payload"),
    )


def from_kinesis(records: DataFrame) -> DataFrame:
    """Convert Kinesis records to bus records.

    Kinesis sequence numbers have up to 129 digits and are zero-padded so the consumer can sort by
    them. The live tables instead store a 64-bit sequence number derived from the arrival time.
    """
    arrival_ts = F.col("approximateArrivalTimestamp")
    tiebreaker = F.pmod(
        F.xxhash64("sequenceNumber"), F.lit(_SEQUENCE_NUMBERS_PER_MILLISECOND)
    )
    return records.select(
        (
            F.unix_millis(arrival_ts) * _SEQUENCE_NUMBERS_PER_MILLISECOND + tiebreaker
        ).alias("sequence_number"),
        to_utc(arrival_ts).alias("arrival_ts"),
        F.col("partitionKey").alias("partition_key"),
        F.col("data").cast("string").alias("payload"),
        F.lpad("sequenceNumber", 129, "0").alias(LONG_SEQUENCE_COLUMN),
    )


class Connector(NamedTuple):
    """A streaming format's earliest-offset options, record converter and sink column names."""

    from_earliest: Mapping[str, str]
    to_records: Callable[[DataFrame], DataFrame]
    key_and_payload: tuple[str, str]


# Keyed by streaming format name.
CONNECTORS = {
    "kafka": Connector({"startingOffsets": "earliest"}, from_kafka, ("key", "value")),
    "aws-kinesis": Connector(
        {"kinesis.startingPosition": "TRIM_HORIZON"},
        from_kinesis,
        ("partitionKey", "data"),
    ),
}


def stream_broker(
    spark: SparkSession, name: str, options: Mapping[str, str]
) -> DataFrame:
    """Stream from one of ``CONNECTORS``, at the earliest offset unless ``options`` override it."""
    connector = CONNECTORS[name]
    reader = (
        spark.readStream.format(name)
        .options(**connector.from_earliest)
        .options(**options)
    )
    return connector.to_records(reader.load())


def create_broker_writer(
    records: DataFrame, name: str, options: Mapping[str, str]
) -> DataStreamWriter:
    """Create a stream writer for keyed records. The consumer drops duplicates caused by retries."""
    messages = records.select("partition_key", "payload").toDF(
        *CONNECTORS[name].key_and_payload
    )
    return messages.writeStream.format(name).options(**options)
