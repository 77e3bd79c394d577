"""File listings as DataFrames, to detect changes without collecting file names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import get_core_count


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List each data file's ``path``, ``size`` and ``modified`` (epoch ms) without opening it."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    modified = F.unix_millis("modificationTime").alias("modified")
    return files_df.select("path", F.col("length").alias("size"), modified).coalesce(
        get_core_count(spark)
    )


def fingerprint(condition: Column | None = None) -> Column:
    """Return an aggregate hash that changes when a listed file is added, removed or rewritten."""
    file_hash = F.xxhash64(F.substring_index("path", "/", -2), "size", "modified")
    return F.coalesce(
        F.bit_xor(file_hash if condition is None else F.when(condition, file_hash)),
        F.lit(0),
    )


def file_modified() -> Column:
    """Return the ``modified`` time of a row's source file. Filtering on it prunes whole files."""
    return F.unix_millis("_metadata.file_modification_time")
