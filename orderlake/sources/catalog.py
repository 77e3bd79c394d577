"""Register processed events, customers and products as external tables for ad-hoc SQL."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql.types import StructType

from orderlake.events.kinds import KINDS, ORDER
from orderlake.schemas import TABLES
from orderlake.session import defaults
from orderlake.sources.compaction import date_folder
from orderlake.sources.folder import Folder
from orderlake.sources.lake import Lake
from orderlake.sources.tables import current_path

# Partition discovery only needs partition names, so skip listing each partition's files.
_SKIP_STATS_CONF = {"spark.sql.hive.gatherFastStats": "false"}


@dataclass(frozen=True)
class Catalog:
    """A database of ``orders``, ``items``, ``payments``, ``customers`` and ``products``."""

    lake: Lake
    database: str = "processed"

    def name(self, table: str) -> str:
        return f"`{self.database}`.{table}"

    def register(self) -> None:
        """Create or refresh the tables to cover all files written, preferring compacted copies.

        Safe to call repeatedly. Raises ``ValueError`` if the database belongs to another lake.
        """
        spark, lake = self.lake.spark, self.lake
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
            f"COMMENT {_quote_sql_string(lake.root)} LOCATION {_quote_sql_string(f'{lake.root}/catalog')}"
        )
        if (owner := spark.catalog.getDatabase(self.database).description) != lake.root:
            raise ValueError(
                f"database {self.database} is not that of this lake: {owner}"
            )
        for kind in KINDS:
            self._create(
                kind.table, kind.schema, lake.processed(kind), *kind.partition_columns
            )
        for name in ("customers", "products"):
            folder = current_path(spark, lake.staging, f"stg_{name}")
            self._create(name, TABLES[f"stg_{name}"], folder)
            location = _quote_sql_string(Folder(spark, folder).qualified())
            spark.sql(f"ALTER TABLE {self.name(name)} SET LOCATION {location}")

        with defaults(spark, _SKIP_STATS_CONF):
            spark.catalog.recoverPartitions(self.name(ORDER.table))
        compacted_paths = lake.orders.current_copies()
        for day in lake.orders.copied_dates():
            self._place_orders(day, compacted_paths.get(day, lake.orders.path))

    def show_new_files(self, table: str, partition_dirs: Iterable[str]) -> None:
        """Refresh a table after an append, registering the date partitions that were written."""
        if days := {
            partition_dir.partition("=")[2] for partition_dir in partition_dirs
        }:
            self._alter_orders("ADD IF NOT EXISTS", *map(_partition_spec, days))
            for day in self.lake.orders.copied_dates():
                if day.isoformat() in days:
                    self._place_orders(day, self.lake.orders.path)
        self.lake.spark.catalog.refreshTable(self.name(table))

    def _place_orders(self, day: date, folder: str) -> None:
        self._alter_orders(
            _partition_spec(day),
            "SET LOCATION",
            _quote_sql_string(date_folder(folder, day)),
        )

    def _alter_orders(self, *clauses: str) -> None:
        self.lake.spark.sql(f"ALTER TABLE {self.name(ORDER.table)} {' '.join(clauses)}")

    def _create(
        self, table: str, schema: StructType, folder: str, *partition_cols: str
    ) -> None:
        Folder(self.lake.spark, folder).create()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
        )
        self.lake.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({schema.toDDL()}) "
            f"USING parquet {partition_clause} LOCATION {_quote_sql_string(folder)}"
        )
        self.lake.spark.catalog.refreshTable(self.name(table))


def _partition_spec(day: date | str) -> str:
    return f"PARTITION (purchase_date = '{day}')"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
