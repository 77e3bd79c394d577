"""Encode feed rows as keyed JSON envelopes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.events.kinds import EventKind
from orderlake.functions.text import or_unknown
from orderlake.schemas import TABLES
from orderlake.sources.csv_files import read_feed
from orderlake.sources.tables import union_all


def read_feed_events(
    spark: SparkSession, paths: Mapping[EventKind, str], sent_at: str
) -> DataFrame:
    """Read the CSV feeds at ``paths`` and return one event per row."""
    return union_all(
        to_events(read_feed(spark, path, TABLES[kind.feed]), kind, sent_at)
        for kind, path in paths.items()
    )


def to_events(feed_df: DataFrame, kind: EventKind, sent_at: str) -> DataFrame:
    """Encode each feed row as a ``partition_key`` and a JSON ``payload``.

    Nulls are serialized as empty strings and nothing else is cleaned: validation is left to the
    consumer. Kinds without their own event time use ``sent_at``.
    """
    header = {"event_type": F.lit(kind.event_type), "event_time": F.lit(sent_at)}
    header |= {
        field: F.col(source_column) for field, source_column in kind.header.items()
    }
    envelope = F.struct(
        *[value.alias(field) for field, value in header.items()],
        F.struct(*feed_df.columns).alias("data"),
    )
    return feed_df.fillna("").select(
        or_unknown("order_id").alias("partition_key"),
        F.to_json(envelope).alias("payload"),
    )
