"""Directory layout of the lake's layers, and batch access to its non-transactional tables."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderlake.events.kinds import ORDER, EventKind
from orderlake.schemas import RAW_ARCHIVE
from orderlake.session import defaults, get_job_defaults
from orderlake.sources.compaction import OrderFolder
from orderlake.sources.folder import Folder
from orderlake.sources.store import Store
from orderlake.sources.workspace import get_shared_folder

log = logging.getLogger(__name__)

# Opening a file per date costs more than writing its rows, so even small writes use all cores.
_SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB"
}


@dataclass(frozen=True)
class Lake:
    """One deployment's data. Checkpoints are stored inside it to stay in sync with the tables."""

    spark: SparkSession
    root: str

    @property
    def bus(self) -> str:
        return f"{self.root}/bus"

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def staging(self) -> str:
        """The data directory with the five ``stg_`` tables, usable as input to any report."""
        return f"{self.root}/staging"

    @property
    def warehouse(self) -> Store:
        return self.store("warehouse")

    @property
    def orders(self) -> OrderFolder:
        return OrderFolder(self.processed(ORDER), self.store("compacted"))

    def landing(self, name: str) -> str:
        return f"{self.root}/landing/{name}"

    def processed(self, kind: EventKind) -> str:
        return f"{self.root}/processed/{kind.table}"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def store(self, name: str) -> Store:
        return Store(self.spark, f"{self.root}/{name}")

    def live(self, table: str) -> Store:
        return self.store(f"live/{table}")

    def read_raw(self) -> DataFrame:
        return self.spark.read.schema(RAW_ARCHIVE).json(self.raw)

    def read_processed(self, kind: EventKind) -> DataFrame:
        if kind is ORDER:
            return self.orders.read()
        return self.spark.read.schema(kind.schema).parquet(self.processed(kind))


@contextmanager
def open_lake(spark: SparkSession, root: str | None = None) -> Iterator[Lake]:
    """Yield the lake at ``root``, or a new one in the shared folder, with job defaults applied."""
    if not root:
        root = f"{get_shared_folder(spark)}/orderlake-run-{uuid4().hex}"
        log.info("writing to a new lake at %s", root)
    with defaults(spark, get_job_defaults(spark, Folder(spark, root).is_mounted())):
        yield Lake(spark, root)


def write_processed(rows: DataFrame, kind: EventKind, path: str) -> None:
    """Append rows to ``path``, partitioned like the processed table for ``kind``."""
    if kind.partition_columns:
        write_partitioned(rows, kind.partition_columns, path)
    else:
        rows.write.mode("append").parquet(path)


def write_partitioned(rows: DataFrame, columns: Sequence[str], path: str) -> None:
    """Append one file per partition, or several if a partition is too large for one task."""
    with defaults(rows.sparkSession, _SMALL_PARTITIONS_CONF):
        rows.hint("rebalance", *columns).write.mode("append").partitionBy(
            *columns
        ).parquet(path)
