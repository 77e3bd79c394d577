"""Helpers for reading the tables in a data directory."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.schemas import TABLES
from orderlake.session import get_core_count
from orderlake.sources.folder import Folder

# By default a file stream silently skips files over a week older than the newest one it has seen.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}
# A task reads at least one row group, but much smaller inputs still benefit from parallel parsing.
_ROW_GROUP_BYTES = 2**27
_MIN_REPARTITION_BYTES = 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return a table's initial path, either a Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


class TableVersions:
    """The version history of a table in a data directory.

    A plain folder cannot be updated atomically, so a table is replaced by writing a new folder
    and then a numbered pointer file that references it.
    """

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        self._data = Folder(spark, data_dir)
        self._name = name
        self._pointers = f"_editions/{name}"

    def current(self) -> str:
        latest = self._count()
        name = (
            self._data.read_text(f"{self._pointers}/{latest}") if latest else self._name
        )
        return table_path(self._data.path, name)

    def superseded(self) -> list[str]:
        """List the folders no longer in use, including those left by failed replacements."""
        prefixes = (f"{self._name}.parquet", f"{self._name}-edition-")
        folders = {
            self._data / name
            for name in self._data.names_in("")
            if name.startswith(prefixes)
        }
        return sorted(folders - {self.current()})

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a new path that becomes the current version if the block exits without an error."""
        version = self._count() + 1
        name = f"{self._name}-edition-{uuid4().hex}"
        yield table_path(self._data.path, name)
        self._data.write_new(f"{self._pointers}/{version}", name)

    def _count(self) -> int:
        return sum(name.isdigit() for name in self._data.names_in(self._pointers))


def current_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's current path, which is ``table_path`` unless it has been replaced."""
    return TableVersions(spark, data_dir, name).current()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``schemas.TABLES`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(current_path(spark, data_dir, name))


def repartition_unsplittable_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition data from a single unsplittable file to parallelize expensive per-row work."""
    file = Folder(df.sparkSession, path)
    if file.is_file() and _MIN_REPARTITION_BYTES <= file.size() < _ROW_GROUP_BYTES:
        return df.repartition(get_core_count(df.sparkSession))
    return df


def literal_table(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a small constant table. Unlike ``createDataFrame``, this starts no Python workers."""

    def to_struct(values: Sequence):
        pairs = zip(schema, values, strict=True)
        return F.struct(
            *[F.lit(v).cast(field.dataType).alias(field.name) for field, v in pairs]
        )

    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*map(to_struct, rows)))
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Build a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    columns = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    ]
    return spark.range(1).selectExpr(*columns).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
