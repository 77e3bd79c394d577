"""Read and write the event bus as Parquet files. See ``brokers`` for Kafka and Kinesis.

Every reader returns the same four columns: ``sequence_number``, ``arrival_ts``,
``partition_key`` and ``payload``, the record's bytes as text. The jobs expect each order's
records to be delivered in sequence order across micro-batches. Ordering within a batch
does not matter.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.times import utc_now
from orderlake.operators.keys import surrogate_keys_after
from orderlake.schemas import BUS_RECORDS
from orderlake.sources.folder import Folder
from orderlake.sources.tables import (
    NO_FILE_AGE_LIMIT,
    repartition_unsplittable_file,
    table_path,
)

# Brokers whose sequence numbers exceed 64 bits add them in this column as sortable strings.
LONG_SEQUENCE_COLUMN = "long_sequence_number"


def get_ordering_column(bus_df: DataFrame) -> str:
    """Return the name of the most precise column for ordering records within a key."""
    return (
        LONG_SEQUENCE_COLUMN
        if LONG_SEQUENCE_COLUMN in bus_df.columns
        else "sequence_number"
    )


def bus_path(data_dir: str) -> str:
    """Return the path of the captured bus records in a data directory."""
    return table_path(data_dir, "bus_records")


def read_bus(spark: SparkSession, path: str) -> DataFrame:
    """Read all records in a bus file or folder."""
    records_df = spark.read.schema(BUS_RECORDS).parquet(path, recursiveFileLookup=True)
    return _with_text_payload(repartition_unsplittable_file(records_df, path))


def stream_bus(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new records from a bus file or folder, starting at the earliest.

    ``files_per_batch`` caps the files per micro-batch. A backlog is processed oldest first.
    """
    if Folder(spark, path).is_file():
        # The streaming file source accepts a folder or a glob, but not a plain file path.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    reader = spark.readStream.schema(BUS_RECORDS).options(
        recursiveFileLookup=True, **NO_FILE_AGE_LIMIT
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_text_payload(reader.parquet(path))


def publish(
    events_df: DataFrame, path: str, *order_by: str, num_shards: int = 8
) -> None:
    """Append events (``partition_key``, ``payload``) to a bus folder, continuing its sequence.

    Events with the same key are stored contiguously in one shard and may span several files.
    Their sequence numbers follow the ``order_by`` columns.
    """
    spark = events_df.sparkSession
    Folder(spark, path).create()
    existing_df = spark.read.schema(BUS_RECORDS).parquet(path, recursiveFileLookup=True)
    max_sequence = existing_df.select(
        F.coalesce(F.max("sequence_number"), F.lit(0))
    ).scalar()
    records_df = (
        events_df.withColumn(
            "shard", F.pmod(F.hash("partition_key"), F.lit(num_shards))
        )
        .hint("rebalance", "partition_key")
        .sortWithinPartitions("shard", "partition_key", *order_by)
        .select(
            surrogate_keys_after(max_sequence).alias("sequence_number"),
            utc_now().alias("arrival_ts"),
            "partition_key",
            F.col("payload").cast("binary").alias("data"),
            "shard",
        )
    )
    records_df.write.mode("append").partitionBy("shard").parquet(path)


def _with_text_payload(records_df: DataFrame) -> DataFrame:
    return records_df.withColumn("payload", F.col("data").cast("string")).drop("data")
