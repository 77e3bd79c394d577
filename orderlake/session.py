"""Spark session defaults and helpers for running independent steps concurrently."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MOUNTED_STORAGE_CONF = {
    # On mounted storage, the driver lists a few thousand directories faster than a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # The default manager spawns several subprocesses for each checkpoint file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def get_job_defaults(spark: SparkSession, is_mounted_storage: bool) -> dict[str, str]:
    """Return settings for streaming and write jobs. They affect speed and memory, never results."""
    cores = get_core_count(spark)
    settings = {
        # Deduplication state outgrows the heap; RocksDB keeps it on disk and uploads only changes.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # A scheduled refresh waits for each stream's progress event; idle streams rarely emit one.
        "spark.sql.streaming.noDataProgressEventInterval": "500ms",
        # This fixes a stream's state store count for its lifetime. Spark's default of 200 is too
        # high for one machine and too low for a large cluster.
        "spark.sql.shuffle.partitions": str(
            cores if is_local(spark) else max(200, 2 * cores)
        ),
        # Prefer a shuffled hash join to sort-merge when all partitions on one side are small.
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
        # List date partitions with one task per core instead of one task per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        # Long IDs are repeated in every layer, and the default codec compresses them poorly.
        "spark.sql.parquet.compression.codec": "zstd",
    }
    return settings | _MOUNTED_STORAGE_CONF if is_mounted_storage else settings


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_core_count(spark: SparkSession) -> int:
    """Return the number of concurrent task slots, based on Spark's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, func: Callable, args: Iterable) -> list:
    """Map ``func`` over a few ``args`` in a thread pool, so their Spark jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), arg) for arg in args
        ]
        return [future.result() for future in futures]


def create_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local session tuned for small datasets, for development and tests."""
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.memory": "4g",
        # Short jobs finish before full JIT optimization pays off, and they reuse generated classes.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            # Hadoop spawns a subprocess to set the permissions of each local file.
            + (
                " -Djdk.lang.Process.launchMechanism=VFORK"
                if sys.platform == "linux"
                else ""
            )
        ),
        "spark.sql.codegen.cache.maxEntries": "2000",
        **(settings or {}),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("orderlake")
    return builder.config(map=conf).getOrCreate()
