"""CSV readers and writers for the shop's feeds and for customer and product exports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake import schemas
from orderlake.operators.joins import lookup
from orderlake.sources.tables import NO_FILE_AGE_LIMIT

# Comma-separated with a header row; embedded quotes are escaped by doubling.
_PARSE_OPTIONS = {"sep": ",", "quote": '"', "escape": '"'}
_FILE_OPTIONS = {"header": True, **_PARSE_OPTIONS}
_KEEP_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark's placeholder for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_EXPORT_PARTITION_PREFIX = "/file_name="


def read_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV feed whose fields may span lines. A header that mismatches ``schema`` fails."""
    return spark.read.csv(
        path, schema, multiLine=True, enforceSchema=False, **_FILE_OPTIONS
    )


def write_feed(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write a CSV feed. Files with multi-line fields are not splittable, so they are kept small."""
    writer = df.write.option("maxRecordsPerFile", rows_per_file)
    writer.csv(path, quoteAll=True, **_FILE_OPTIONS, **_KEEP_WHITESPACE_OPTIONS)


def stream_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw lines of CSV files that land under ``folder``, for ``parse_exports``.

    Files are read as text because the CSV reader silently skips lines containing only spaces.
    """
    lines = spark.readStream.options(**NO_FILE_AGE_LIMIT).text(
        folder, recursiveFileLookup=True
    )
    return lines.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("own_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )


def parse_exports(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse a batch of CSV lines into columns, skipping headers and empty lines.

    Lines that do not match ``schema`` keep their raw text in ``rejected_line``. ``file_name``
    identifies the export. ``arrival`` orders lines by their export's latest file modification
    time, then by path and position in the file.
    """
    position = F.struct("block_start", F.monotonically_increasing_id().alias("row"))
    lines = lines.withColumn("place", position)
    export_window = Window.partitionBy(
        F.regexp_replace("path", f"({_EXPORT_PARTITION_PREFIX}[^/]*)/.*", "$1")
    )
    files_df = (
        lines.groupBy("path", "own_name", "modified")
        .agg(F.min("place").alias("header"))
        .select(
            "path",
            "header",
            F.max("modified").over(export_window).alias("landed"),
            _export_name(),
        )
    )
    options = _PARSE_OPTIONS | {"columnNameOfCorruptRecord": "rejected_line"}
    schema_ddl = schemas.schema(schema, rejected_line=schemas.STRING).toDDL()
    parsed_cols = F.inline(F.array(F.from_csv("line", schema_ddl, options)))
    return (
        lookup(lines, files_df, "path", "inner")
        .where((F.col("place") != F.col("header")) & (F.col("line") != ""))
        .select(
            "file_name",
            F.struct("landed", "path", "place").alias("arrival"),
            parsed_cols,
        )
    )


def write_exports(
    lines: DataFrame, folder: str, schema: StructType, merged_as: str | None = None
) -> None:
    """Write a table of captured lines (``schemas.CSV_LINES``) back out as CSV files.

    Each export becomes a ``file_name=<name>`` partition of numbered parts, each with the header,
    so large exports can be written in parallel. ``merged_as`` combines all exports into one with
    that name, with its lines strictly ordered by ``line_id``.
    """
    body_df = lines.where(F.col("line_no") != 1)
    if merged_as:
        body_df = body_df.withColumn("file_name", F.lit(merged_as))
    row_number = F.row_number().over(
        Window.partitionBy("file_name", "part").orderBy("line_id")
    )
    header = F.when(row_number == 1, ",".join(schema.names) + "\n").otherwise("")
    (
        body_df.repartitionByRange("line_id")
        .withColumn("part", F.format_string("%07d", F.spark_partition_id()))
        .withColumn("line", F.concat(header, "line"))
        .sortWithinPartitions("file_name", "part", "line_id")
        .select("file_name", "part", "line")
        .write.mode("append")
        .partitionBy("file_name", "part")
        .text(folder)
    )


def _export_name() -> Column:
    """Return the partition value for a multi-part export, otherwise the file name."""
    path = F.col("path")
    name = escaped = F.substring_index(
        F.substring_index(path, _EXPORT_PARTITION_PREFIX, -1), "/", 1
    )
    # The name was escaped twice: as a partition value, then as part of a URI.
    for _ in range(2):
        name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return (
        F.when(~path.contains(_EXPORT_PARTITION_PREFIX), F.col("own_name"))
        .when(escaped.contains("%"), name)
        .when(escaped == _HIVE_DEFAULT_PARTITION, "")
        .otherwise(escaped)
        .alias("file_name")
    )
