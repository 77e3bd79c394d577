"""Load newly landed files into the staging tables exactly once.

Each load is a file stream whose checkpoint tracks the files already processed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderlake import schemas
from orderlake.events.kinds import KINDS, EventKind
from orderlake.functions.times import day_of, utc_now
from orderlake.operators.keys import surrogate_keys_after
from orderlake.sources.catalog import Catalog
from orderlake.sources.csv_files import parse_exports, stream_export_lines
from orderlake.sources.folder import Folder
from orderlake.sources.lake import Lake
from orderlake.sources.listing import fingerprint, list_files
from orderlake.sources.tables import (
    NO_FILE_AGE_LIMIT,
    TableVersions,
    current_path,
    empty_table,
)
from orderlake.streaming import runner
from orderlake.streaming.sinks import FileSink, cached, migrate_committed_batches

REJECTED_LINES = schemas.schema(file_name=schemas.STRING, line=schemas.STRING)


@dataclass(frozen=True, eq=False)
class Export:
    """A CSV export whose files land in ``Lake.landing(name)``."""

    name: str
    file_schema: StructType

    @property
    def staging_table(self) -> str:
        return f"stg_{self.name}"

    @property
    def staging_schema(self) -> StructType:
        return schemas.schema(
            schemas.LOAD_METADATA, self.file_schema, file_name=schemas.STRING
        )


CUSTOMER_EXPORT = Export("customers", schemas.CUSTOMER_FILE)
PRODUCT_EXPORT = Export("products", schemas.PRODUCT_FILE)
EXPORTS = (CUSTOMER_EXPORT, PRODUCT_EXPORT)


def start_staging(
    lake: Lake, every: str | None = None, catalog: Catalog | None = None
) -> Iterator[StreamingQuery]:
    """Start the queries that load all five staging tables. Pass the result to ``runner.run``."""
    for kind in KINDS:
        yield start_processed_copy(lake, kind, every)
    for export in EXPORTS:
        yield start_export_copy(lake, export, every, catalog)


def start_processed_copy(
    lake: Lake, kind: EventKind, every: str | None = None
) -> StreamingQuery:
    """Append all columns of an event kind's processed Parquet files to its staging table."""
    source = lake.processed(kind)
    target = _ensure_source_and_table(
        lake, source, kind.staging_table, kind.file_schema
    )
    reader = lake.spark.readStream.schema(kind.file_schema).options(**NO_FILE_AGE_LIMIT)
    writer = reader.parquet(source, recursiveFileLookup=True).writeStream.format(
        "parquet"
    )
    return runner.start(
        writer.option("path", target), lake.checkpoint(kind.staging_table), every
    )


def start_export_copy(
    lake: Lake, export: Export, every: str | None = None, catalog: Catalog | None = None
) -> StreamingQuery:
    """Append valid CSV rows to the export's staging table and quarantine malformed lines.

    ``load_seq`` increases across loads and follows file arrival order within a load.
    """
    source = lake.landing(export.name)
    target = _ensure_source_and_table(
        lake, source, export.staging_table, export.staging_schema
    )
    rejected_line = F.col("rejected_line")

    def write_accepted(parsed_df: DataFrame, path: str) -> None:
        max_seq = read_staged_export(lake, export).select(
            F.coalesce(F.max("load_seq"), F.lit(0))
        )
        load_metadata = {
            "load_seq": surrogate_keys_after(max_seq.scalar()),
            "load_date": day_of(utc_now()),
        }
        sorted_df = parsed_df.where(rejected_line.isNull()).orderBy("arrival")
        sorted_df.withColumns(load_metadata).select(
            *export.staging_schema.names
        ).write.parquet(path)

    def write_rejected(parsed_df: DataFrame, path: str) -> None:
        rejected_df = parsed_df.where(rejected_line.isNotNull()).select(
            "file_name", rejected_line.alias("line")
        )
        rejected_df.write.parquet(path)

    on_publish = catalog and partial(catalog.show_new_files, export.name)
    sinks = (
        FileSink(lake.spark, lake.quarantine(export.name), write_rejected),
        FileSink(lake.spark, target, write_accepted, on_publish),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_exports(batch_df, export.file_schema)) as parsed_df:
            for sink in sinks:
                sink.add(parsed_df, batch_id)
        if current_path(lake.spark, lake.staging, export.staging_table) != target:
            raise RuntimeError(
                f"{export.staging_table} was replaced; start its copy again"
            )

    writer = runner.for_each_batch(stream_export_lines(lake.spark, source), write_batch)
    return runner.start(writer, lake.checkpoint(export.staging_table), every)


def rewrite_staged_export(
    lake: Lake, export: Export, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Replace an export's staging table with a transformed version that later loads append to."""

    def compute_fingerprint() -> int:
        return list_files(lake.spark, old_path).agg(fingerprint()).first()[0]

    versions = TableVersions(lake.spark, lake.staging, export.staging_table)
    with versions.replacing() as new_path:
        old_path = versions.current()
        migrate_committed_batches(
            Folder(lake.spark, old_path), Folder(lake.spark, new_path)
        )
        initial_fingerprint = compute_fingerprint()
        transform(read_staged_export(lake, export)).write.mode("append").parquet(
            new_path
        )
        if compute_fingerprint() != initial_fingerprint:
            raise RuntimeError(
                f"{export.staging_table} grew meanwhile; stop its copy first"
            )


def read_staged_export(lake: Lake, export: Export) -> DataFrame:
    """Read an export's staging table, including each row's source file name."""
    path = current_path(lake.spark, lake.staging, export.staging_table)
    return lake.spark.read.schema(export.staging_schema).parquet(path)


def read_rejected_lines(lake: Lake, export: Export) -> DataFrame:
    """Read the lines that were quarantined while loading an export."""
    return lake.spark.read.schema(REJECTED_LINES).parquet(lake.quarantine(export.name))


def _ensure_source_and_table(
    lake: Lake, source: str, table: str, schema: StructType
) -> str:
    """Create the source directory and staging table if missing, and return the table path."""
    Folder(lake.spark, source).create()
    target = current_path(lake.spark, lake.staging, table)
    if not Folder(lake.spark, target).exists():
        empty_table(lake.spark, schema).write.mode("ignore").parquet(target)
    return target
