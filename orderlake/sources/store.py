"""Parquet tables with atomic multi-table commits.

Plain Parquet has neither UPDATE nor transactions, so a transaction here writes new folders and
then commits one small numbered manifest that lists the folders of every table. Readers use
the latest manifest; no manifest references the output of a failed run. Nothing is overwritten
or deleted, and a store supports only one writer at a time.
"""

import json
import math
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.sources.folder import Folder
from orderlake.sources.tables import empty_table

# Size-tiered compaction: this many small folders of similar size are compacted into one. Each row
# is thus rewritten only a few times, and only together with appends of comparable size.
COMPACTION_THRESHOLD = 16
_LARGE_FOLDER_BYTES = 2**30

Transform = Callable[[DataFrame], DataFrame]


def evenly(rows: DataFrame) -> DataFrame:
    """Rebalance rows into unsorted files of similar size. This is the default file layout."""
    return rows.hint("rebalance")


@dataclass(frozen=True)
class Table:
    """The definition of a table in a store.

    ``merge`` turns appends into merge-on-read upserts: it reduces the rows of several appends to
    the current ones at read time, so write cost scales with the change rather than the table.
    ``layout`` arranges rows in files during compaction.
    """

    name: str
    schema: StructType
    merge: Transform | None = None
    layout: Transform = evenly


class Snapshot:
    """A view of a store's tables as of one manifest."""

    def __init__(self, spark: SparkSession, root: Folder, manifest: dict):
        self.spark = spark
        self._root = root
        self._manifest = manifest

    def covers(self, position) -> bool:
        """Return whether ``position`` (a batch id or run date) has already been committed."""
        committed_position = self._manifest["position"]
        return committed_position is not None and position <= committed_position

    def notes(self, table: Table) -> dict:
        """Return the small metadata committed with a table, such as the last key assigned."""
        return self._entry(table)["notes"]

    def folders(self, table: Table) -> list[str]:
        return [self._root / part["folder"] for part in self._entry(table)["parts"]]

    def read(self, table: Table, key_filter: Transform | None = None) -> DataFrame:
        """Read a table. ``key_filter`` may drop entire keys first to avoid merging them."""
        return self._scan(table, self.folders(table), key_filter)

    def _scan(
        self, table: Table, folders: list[str], key_filter: Transform | None = None
    ) -> DataFrame:
        if not folders:
            return empty_table(self.spark, table.schema)
        rows = self.spark.read.schema(table.schema).parquet(*folders)
        if key_filter:
            rows = key_filter(rows)
        if table.merge and len(folders) > 1:
            rows = table.merge(rows)
        return rows.select(*table.schema.names)

    def _entry(self, table: Table) -> dict:
        default_entry = {
            "schema": table.schema.simpleString(),
            "parts": [],
            "notes": {},
        }
        return self._manifest["tables"].setdefault(table.name, default_entry)


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes; other readers see them after commit."""

    def create_if_missing(self, *tables: Table) -> None:
        """Register tables, raising ``ValueError`` if a schema differs from the stored one."""
        for table in tables:
            stored_schema = self._entry(table)["schema"]
            if stored_schema != table.schema.simpleString():
                raise ValueError(
                    f"{table.name} is stored with another schema: {stored_schema}"
                )

    def add_folder(self, table: Table) -> str:
        """Add a new folder to the table and return its path for the caller to write."""
        self.create_if_missing(table)
        folder = f"{table.name}/{self._manifest['version']}-{uuid4().hex}"
        self._entry(table)["parts"].append({"folder": folder})
        return self._root / folder

    def keep_folders(self, table: Table, folders: Collection[str]) -> None:
        """Remove all other folders from the table. Their files remain for earlier snapshots."""
        parts = self._entry(table)["parts"]
        parts[:] = [part for part in parts if self._root / part["folder"] in folders]

    def clear(self, table: Table) -> None:
        self.keep_folders(table, ())

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return them read back from storage."""
        self.clear(table)
        return self.append(table, rows)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and read them back. They must be pre-merged if ``table.merge`` is set."""
        folder = self.add_folder(table)
        rows.select(*table.schema.names).write.parquet(folder)
        parts = self._entry(table)["parts"]
        n_bytes = Folder(self.spark, folder).size()
        if n_bytes < _LARGE_FOLDER_BYTES:
            tier = parts[-1]["tier"] = int(math.log(n_bytes + 1, COMPACTION_THRESHOLD))
            same_tier = [
                self._root / part["folder"]
                for part in parts
                if part.get("tier") == tier
            ]
            if len(same_tier) >= COMPACTION_THRESHOLD:
                self._replace_folders(table, same_tier, self._scan(table, same_tier))
        return self._scan(table, [folder])

    def rewrite(
        self, table: Table, condition: Column, transform: Transform
    ) -> tuple[DataFrame, DataFrame]:
        """Rewrite folders with a row matching ``condition``; return their rows before and after."""
        name = F.element_at(F.split("_metadata.file_path", "/"), -2)
        matching_folders_df = self.read(table).where(condition).select(name).distinct()
        names = {name for (name,) in matching_folders_df.collect()}
        folders = [
            folder
            for folder in self.folders(table)
            if folder.rpartition("/")[2] in names
        ]
        before_df = self._scan(table, folders)
        return before_df, self._replace_folders(table, folders, transform(before_df))

    def _replace_folders(
        self, table: Table, folders: list[str], rows: DataFrame
    ) -> DataFrame:
        self.keep_folders(table, set(self.folders(table)) - set(folders))
        return self.append(table, table.layout(rows))


class Store:
    """A folder of tables that are committed together."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)

    @property
    def checkpoint(self) -> str:
        """The checkpoint location of the stream that writes to this store."""
        return self.root / "_checkpoint"

    def version(self) -> int:
        """Return the number of commits. Manifests are numbered from 0, so no listing is needed."""

        def is_missing(number: int) -> bool:
            return not self.root.exists(_manifest_name(number))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit, isolated from later changes."""
        return Snapshot(self.spark, self.root, self._manifest(self.version()))

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def change(self, position=None) -> Iterator[Transaction]:
        """Open a transaction and commit it if the block exits without an error."""
        version = self.version()
        manifest = self._manifest(version) | {"version": version + 1}
        yield Transaction(self.spark, self.root, manifest)
        if position is not None:
            manifest["position"] = position
        self.root.write_new(_manifest_name(version), json.dumps(manifest))

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Commit ``rows`` as the new contents of one table, and return that table."""
        with self.change() as txn:
            return txn.replace(table, rows)

    def retired_folders(self, keep_versions: int = 1) -> list[str]:
        """List folders that no retained version references, for a retention job to delete.

        Folder names start with the version they were written for, which is used to exclude
        those of an in-progress transaction.
        """
        latest = self.version()
        retained = range(max(1, latest - keep_versions + 1), latest + 1)
        entries = [
            entry
            for version in retained
            for entry in self._manifest(version)["tables"].items()
        ]
        referenced = {part["folder"] for _, entry in entries for part in entry["parts"]}
        return sorted(
            self.root / f"{table}/{name}"
            for table in dict(entries)
            for name in self.root.names_in(table)
            if int(name.partition("-")[0]) <= latest
            and f"{table}/{name}" not in referenced
        )

    def _manifest(self, version: int) -> dict:
        if version == 0:
            return {"position": None, "tables": {}}
        return json.loads(self.root.read_text(_manifest_name(version - 1)))


def _manifest_name(number: int) -> str:
    return f"_manifests/{number:012d}.json"
