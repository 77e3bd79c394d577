"""Bus traffic metrics for sizing state and watermarks and for detecting schema drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.events.decoding import valid_events, with_envelope
from orderlake.events.kinds import ORDER
from orderlake.functions.money import safe_divide
from orderlake.functions.text import is_non_empty
from orderlake.functions.times import minutes
from orderlake.operators.joins import lookup
from orderlake.operators.ordered import with_running_maxima
from orderlake.schemas import EVENT_KEY
from orderlake.sources.bus import bus_path, read_bus
from orderlake.sources.workspace import materialize

# A frequent-items sketch of this size has an error below 0.2% of the record count. A 0.75%
# threshold therefore reports every value above 1% and none below 0.5%, so at most 200 values.
_SKETCH_ITEMS = 1500
_MIN_REPORTED_SHARE = 0.0075
_MAX_REPORTED_KEYS = 200
_SKETCH_MERGE_PARTITIONS = 64


def bus_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates and payload conflicts by event type and delay since the original event."""
    occurrence = F.struct("sequence_number", "arrival_ts", "digest")
    events = materialize(
        valid_events(read_bus(spark, bus_path(data_dir))).select(
            *EVENT_KEY,
            "sequence_number",
            "arrival_ts",
            F.xxhash64("payload").alias("digest"),
        )
    )
    originals = (
        events.groupBy(*EVENT_KEY)
        .agg(F.min(occurrence).alias("original"), F.count("*").alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )
    # A struct join key makes the join null-safe, since line_no can be null.
    join_key = F.struct(*EVENT_KEY).alias("key")
    delay = F.col("arrival_ts") - F.col("original.arrival_ts")
    delay_band = (
        F.when(delay < minutes(1), "under_1m")
        .when(delay < minutes(60), "under_1h")
        .when(delay < minutes(24 * 60), "under_1d")
        .otherwise("longer")
    )
    return (
        lookup(
            events.select("*", join_key),
            originals.select(join_key, "original"),
            "key",
            "inner",
        )
        .where(F.col("sequence_number") != F.col("original.sequence_number"))
        .groupBy("event_type", delay_band.alias("delay_band"))
        .agg(
            F.count("*").alias("n_duplicates"),
            F.count_if(F.col("digest") != F.col("original.digest")).alias(
                "n_conflicting"
            ),
        )
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields per event type to detect new or increasingly blank fields."""
    field_stats = (
        with_envelope(read_bus(spark, bus_path(data_dir)), "event_type", "data")
        .where("event_type IS NOT NULL AND data IS NOT NULL")
        .select("*", F.posexplode_outer("data").alias("place", "field_name", "value"))
        .groupBy("event_type", "field_name")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(F.coalesce("value", F.lit("")) == "").alias("n_blank"),
            F.min("arrival_ts").alias("first_seen"),
            F.max("arrival_ts").alias("last_seen"),
            # Count each record at its first field to get the totals without parsing twice.
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_opened"),
        )
    )
    share = F.col("n_records") / F.sum("n_opened").over(
        Window.partitionBy("event_type")
    )
    named_fields = field_stats.withColumn("share", share).where(
        "field_name IS NOT NULL"
    )
    return named_fields.select(
        "event_type",
        "field_name",
        "n_records",
        "n_blank",
        "share",
        "first_seen",
        "last_seen",
    )


def order_event_lateness(
    spark: SparkSession,
    data_dir: str,
    allowed_hours: Sequence[int] = (0, 1, 24, 168, 720),
) -> DataFrame:
    """Count the snapshots and entire orders a purchase-time watermark would drop at each delay."""
    snapshots = materialize(
        valid_events(read_bus(spark, bus_path(data_dir)), ORDER).select(
            "sequence_number", "order_id", "purchase_ts"
        )
    )
    lateness = F.col("newest") - F.col("purchase_ts")
    orders = (
        with_running_maxima(
            snapshots, {"newest": F.col("purchase_ts")}, ["sequence_number"]
        )
        .groupBy("order_id")
        .agg(
            F.count("*").alias("n"),
            *[
                F.count_if(lateness > minutes(60 * h)).alias(f"late_{h}")
                for h in allowed_hours
            ],
        )
    )
    loss_metrics = [
        F.struct(
            F.lit(hours).alias("allowed_hours"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_snapshots"),
            F.coalesce(F.sum(f"late_{hours}"), F.lit(0)).alias("n_late"),
            F.count_if(F.col(f"late_{hours}") == F.col("n")).alias("n_orders_lost"),
        )
        for hours in allowed_hours
    ]
    return orders.agg(F.array(*loss_metrics).alias("losses")).select(F.inline("losses"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use sketches to find partition keys, products and sellers with at least 1% of bus traffic."""
    records = read_bus(spark, bus_path(data_dir))
    key_values = (
        with_envelope(records, "product_id", "seller_id")
        .unpivot(
            [], ["partition_key", "product_id", "seller_id"], "field_name", "key_value"
        )
        .where(is_non_empty("key_value"))
    )
    # Merge in two stages so that no single task receives every partial sketch.
    sketches = (
        key_values.withColumn(
            "merger", F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS
        )
        .groupBy("field_name", "merger")
        .agg(F.expr(f"approx_top_k_accumulate(key_value, {_SKETCH_ITEMS}) AS sketch"))
        .groupBy("field_name")
        .agg(F.expr(f"approx_top_k_combine(sketch, {_SKETCH_ITEMS}) AS sketch"))
    )
    estimates = F.expr(f"approx_top_k_estimate(sketch, {_MAX_REPORTED_KEYS})")
    return (
        sketches.select("field_name", F.inline(estimates))
        .toDF("field_name", "key_value", "est_records")
        .where(
            F.col("est_records")
            >= records.select(F.count("*")).scalar() * _MIN_REPORTED_SHARE
        )
    )


def bus_shard_load(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Simulate each shard's total load, peak load per minute and load from its hottest key.

    Shards split the MD5 hash range of the partition keys evenly. Adding shards relieves a hot
    shard only if its ``top_key_share`` is low.
    """
    key_hash = F.conv(F.substring(F.md5("partition_key"), 1, 8), 16, 10).cast("long")
    n_records = F.col("n_records")
    n_bytes = F.col("n_bytes")
    is_minute = F.isnotnull("minute")
    return (
        read_bus(spark, bus_path(data_dir))
        .withColumn("shard", F.shiftright(key_hash * shards, 32).cast("int"))
        .withColumn("minute", F.window("arrival_ts", "1 minute")["start"])
        .groupingSets(
            [["shard", "minute"], ["shard", "partition_key"]],
            "shard",
            "minute",
            "partition_key",
        )
        .agg(
            F.count("*").alias("n_records"),
            F.sum(F.octet_length("payload")).alias("n_bytes"),
        )
        .groupBy("shard")
        .agg(
            F.sum(F.when(is_minute, n_records)).alias("n_records"),
            F.sum(F.when(is_minute, n_bytes)).alias("n_bytes"),
            F.max(F.when(is_minute, n_records)).alias("peak_minute_records"),
            F.max(F.when(is_minute, n_bytes)).alias("peak_minute_bytes"),
            F.count("partition_key").alias("n_keys"),
            F.max(F.when(~is_minute, n_records)).alias("top_key_records"),
        )
        .withColumn("top_key_share", safe_divide("top_key_records", "n_records"))
    )
