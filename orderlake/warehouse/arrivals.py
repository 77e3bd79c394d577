"""Detect new staging rows for incremental loads.

Each load stores a bookmark with its target table: for every staging table, the latest file
modification time (the high-water mark) and a fingerprint of all files. If the files up to that
time still match the fingerprint, the next load reads only newer files. Otherwise staging was
compacted, repaired or restored, and all rows are treated as new. Loads skip rows they have already
loaded, so bookmarks are only an optimization and never cause data loss.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.times import is_before
from orderlake.sources.folder import Folder
from orderlake.sources.listing import file_modified, fingerprint, list_files
from orderlake.sources.tables import current_path, union_all
from orderlake.warehouse.staged import ARRIVAL_COLUMNS, Staged


class StagingFiles:
    """A point-in-time snapshot of the staging table files in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        paths = {
            table: current_path(spark, data_dir, f"stg_{table}")
            for table in ARRIVAL_COLUMNS
        }
        existing_tables = [
            table for table, path in paths.items() if Folder(spark, path).exists()
        ]
        self._files = {
            table: list_files(spark, paths[table]) for table in existing_tables
        }
        if not self._files:
            raise FileNotFoundError(f"{data_dir} holds no staging table")
        files = union_all(
            df.withColumn("table", F.lit(t)) for t, df in self._files.items()
        )
        states = files.groupBy("table").agg(F.max("modified"), fingerprint()).collect()
        self.states = dict.fromkeys(paths, [0, 0]) | {
            table: state for table, *state in states
        }

    def rewind(self, table: str, snapshot: "StagingFiles") -> None:
        """Pin one table to an earlier ``snapshot``, deferring newer files to the next load."""
        self._files[table], self.states[table] = (
            snapshot._files[table],
            snapshot.states[table],
        )

    def have_grown_from(self, table: str, state: list[int]) -> bool:
        """Return whether a table is unchanged since ``state``, apart from appended newer files."""
        high_water_mark, expected_fingerprint = state
        return state == self.states[table] or (
            self._files[table]
            .agg(fingerprint(F.col("modified") <= high_water_mark))
            .first()[0]
            == expected_fingerprint
        )


@dataclass(frozen=True)
class Increment:
    """A staging table's new ``rows``, flagged when known to be empty or the full table."""

    rows: DataFrame
    are_none: bool = False
    are_all: bool = False


@dataclass(frozen=True, kw_only=True)
class Tracked(Staged):
    """A point-in-time view of staging that can identify rows added since a previous load."""

    files: StagingFiles

    @classmethod
    def of(cls, staged: Staged) -> "Tracked":
        if isinstance(staged, cls):
            return staged
        files = StagingFiles(staged.spark, staged.data_dir)
        return cls(staged.spark, staged.data_dir, staged.before, files=files)

    def until(self, before: date | None) -> "Tracked":
        return replace(self, before=before)

    @property
    def marks(self) -> dict:
        """The bookmark to store after loading these rows and pass to ``arrivals`` next time."""
        return {
            "before": (self.before or date.max).isoformat(),
            "files": self.files.states,
        }

    def arrivals(self, table: str, bookmark: Mapping | None) -> Increment:
        """Return the rows of ``table``, such as 'items', that are new since ``bookmark``."""
        df = getattr(self, table)
        current_bookmark = self.marks
        if (
            not bookmark
            or bookmark["before"] > current_bookmark["before"]
            or not self.files.have_grown_from(table, bookmark["files"][table])
        ):
            return Increment(df, are_all=True)
        predicates = []
        if bookmark["files"][table] != current_bookmark["files"][table]:
            predicates.append(file_modified() > bookmark["files"][table][0])
        if bookmark["before"] != current_bookmark["before"]:
            predicates.append(
                ~is_before(
                    ARRIVAL_COLUMNS[table], date.fromisoformat(bookmark["before"])
                )
            )
        return Increment(
            df.where(reduce(or_, predicates, F.lit(False))), are_none=not predicates
        )

    def _read(self, table: str) -> DataFrame:
        return (
            super()._read(table).where(file_modified() <= self.files.states[table][0])
        )
