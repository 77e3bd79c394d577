"""Compaction of the small files that streaming leaves in the processed orders folder.

The source folder is never modified: the consumer keeps appending to it, and staging would ingest
rewritten files as new. Each date partition is instead compacted into a store, with a marker holding
the fingerprint of its source files. Readers use the compacted copy while the fingerprint matches.
If a late file arrives, they fall back to the small files until the next compaction.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.events.kinds import ORDER
from orderlake.schemas import BIGINT, DATE, STRING, schema
from orderlake.session import get_core_count
from orderlake.sources.listing import fingerprint, list_files
from orderlake.sources.store import Store, Table
from orderlake.sources.tables import union_all
from orderlake.sources.workspace import materialize

_ORDERS = Table("orders", ORDER.schema)
# One row per calendar day, so it is safe to broadcast or collect.
_COMPACTION_MARKERS = Table(
    "marks", schema(purchase_date=DATE, fingerprint=BIGINT, copy=STRING)
)


@dataclass(frozen=True)
class OrderFolder:
    """The processed orders at ``path``, and the ``store`` of their compacted date partitions."""

    path: str
    store: Store

    def read(self, *metadata_cols: str) -> DataFrame:
        """Read each order once, preferring compacted files, with optional file metadata columns."""
        compacted_paths = self.current_copies()
        is_compacted = F.col("purchase_date").isin(list(compacted_paths))
        dfs = [self._scan(self.path).where(~is_compacted)] + [
            self._scan(
                folder,
                *[day for day in compacted_paths if compacted_paths[day] == folder],
            )
            for folder in set(compacted_paths.values())
        ]
        return union_all(df.select(*ORDER.schema.names, *metadata_cols) for df in dfs)

    def current_copies(self) -> dict[date, str]:
        """Map each date with an up-to-date compacted copy to the folder that holds it."""
        snapshot = self.store.snapshot()
        if not snapshot.folders(_COMPACTION_MARKERS):
            return {}
        markers_df = snapshot.read(_COMPACTION_MARKERS).join(
            self._dates(), ["purchase_date", "fingerprint"]
        )
        return {
            row.purchase_date: self.store.root / row["copy"]
            for row in markers_df.collect()
        }

    def copied_dates(self) -> list[date]:
        """Return the dates that have a compacted copy, even a stale one."""
        return [
            row.purchase_date for row in self.store.read(_COMPACTION_MARKERS).collect()
        ]

    def compact(self, closed_before: date, file_bytes: int = 128 * 2**20) -> DataFrame:
        """Compact partitions before ``closed_before`` that have more files than their size needs.

        Commits only if every compacted partition matches its source row count. Returns source
        file statistics per partition: ``purchase_date``, ``n_files`` and ``n_bytes``.
        """
        stats_df = materialize(self._dates())
        with self.store.change() as txn:
            markers_df = txn.read(_COMPACTION_MARKERS)
            due = F.broadcast(
                stats_df.join(markers_df, ["purchase_date", "fingerprint"], "left_anti")
                .withColumn("n_needed", F.ceil(F.col("n_bytes") / file_bytes))
                .where(
                    (stats_df.purchase_date < closed_before)
                    & (stats_df.n_files > F.col("n_needed"))
                )
                .withColumn(
                    "first_task",
                    F.sum("n_needed").over(Window.orderBy("purchase_date")),
                )
            )
            if sizes := dict(due.select("purchase_date", "n_bytes").collect()):
                orders = self._scan(self.path, *sizes)
                folder = txn.add_folder(_ORDERS)
                tasks = max(
                    get_core_count(txn.spark),
                    math.ceil(sum(sizes.values()) / file_bytes),
                )
                _rewrite(orders, due, folder, tasks)
                _check_row_counts(orders, self._scan(folder))
                relative_path = F.lit(folder.removeprefix(self.store.root / ""))
                unchanged_df = markers_df.join(due, "purchase_date", "left_anti")
                new_markers_df = due.withColumn("copy", relative_path).select(
                    *markers_df.columns
                )
                markers_df = txn.replace(
                    _COMPACTION_MARKERS, unchanged_df.union(new_markers_df)
                )
                active_folders = markers_df.select("copy").distinct().collect()
                txn.keep_folders(
                    _ORDERS, [self.store.root / name for (name,) in active_folders]
                )
        return stats_df.drop("fingerprint")

    def _dates(self) -> DataFrame:
        day = F.regexp_extract("path", ".*/purchase_date=([^/]*)", 1).try_cast("date")
        return (
            list_files(self.store.spark, self.path)
            .groupBy(day.alias("purchase_date"))
            .agg(
                F.count("*").alias("n_files"),
                F.sum("size").alias("n_bytes"),
                fingerprint().alias("fingerprint"),
            )
        )

    def _scan(self, folder: str, *days: date) -> DataFrame:
        reader = self.store.spark.read.schema(ORDER.schema).option("basePath", folder)
        return reader.parquet(*[date_folder(folder, day) for day in days] or [folder])


def date_folder(folder: str, day: date) -> str:
    return f"{folder}/purchase_date={day}"


def _rewrite(orders: DataFrame, due: DataFrame, folder: str, tasks: int) -> None:
    """Write compacted files, assigned round-robin so no task gets two for the same date."""
    hashed_df = orders.withColumn(
        "lot", F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    partition_id = (F.col("first_task") + F.pmod("lot", "n_needed")).cast("int")
    repartitioned_df = hashed_df.join(due, "purchase_date").repartitionById(
        tasks, partition_id
    )
    repartitioned_df.select(*ORDER.schema.names).write.partitionBy(
        "purchase_date"
    ).parquet(folder)


def _check_row_counts(source_df: DataFrame, copy: DataFrame) -> None:
    deltas_df = source_df.selectExpr("purchase_date", "-1 AS n")
    deltas_df = deltas_df.union(copy.selectExpr("purchase_date", "1 AS n"))
    mismatch = (
        deltas_df.groupBy("purchase_date")
        .agg(F.sum("n").alias("n"))
        .where("n != 0")
        .first()
    )
    if mismatch:
        raise RuntimeError(
            f"compacting {mismatch.purchase_date} changed its rows by {mismatch.n}"
        )
