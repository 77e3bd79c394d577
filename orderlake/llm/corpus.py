"""Corpus table readers, and helpers to checkpoint results and join them back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.joins import lookup
from orderlake.session import defaults, get_shuffle_partitions
from orderlake.sources.folder import Folder
from orderlake.sources.listing import fingerprint, list_files
from orderlake.sources.tables import (
    repartition_unsplittable_file,
    table_path,
    union_all,
)
from orderlake.sources.workspace import materialize

ROW_KEY = "row_key"

_CHECKPOINT_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_STORED_BYTES_PER_PARTITION = 128 << 20
# Above this limit, tracking shuffle blocks costs more than letting larger tasks spill.
_MAX_PARTITIONS = 1 << 18


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
    path = table_path(data_dir, "documents")
    return repartition_unsplittable_file(spark.read.parquet(path), path)


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id``, ``text``) that must be excluded from training."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def data_version(spark: SparkSession, data_dir: str) -> str:
    """Return a fingerprint that changes with any document or benchmark file, opening none."""
    listings = (
        list_files(spark, table_path(data_dir, name))
        for name in ("documents", "benchmark")
    )
    return union_all(listings).agg(F.hex(fingerprint())).first()[0]


def shuffle_settings(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return Spark settings that scale the number of shuffle partitions with the corpus size."""
    target_partitions = (
        Folder(spark, table_path(data_dir, "documents")).size()
        // _STORED_BYTES_PER_PARTITION
    )
    n_partitions = max(
        get_shuffle_partitions(spark), min(target_partitions, _MAX_PARTITIONS)
    )
    return {"spark.sql.shuffle.partitions": str(n_partitions)}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, clean up its upstream shuffle files, and read it back."""
    with defaults(df.sparkSession, _CHECKPOINT_WRITE_CONF):
        return materialize(df)


def broadcast_if_small(df: DataFrame, max_bytes: int = 32 << 20) -> DataFrame:
    """Add a broadcast hint to a checkpointed DataFrame if its JSON size is at most ``max_bytes``.

    This avoids shuffling the documents on the other side of the join. Larger tables are shuffled.
    """
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (size_bytes or 0) <= max_bytes else df


def row_key(*extra_cols: str) -> Column:
    """Build a join key from id, text hash and ``extra_cols``, safe for null and duplicate ids."""
    return F.struct(
        "doc_id", F.xxhash64(text_or_empty()).alias("text_hash"), *extra_cols
    ).alias(ROW_KEY)


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct once per row."""
    return unpack_doc(
        docs.select(F.struct("*").alias("doc"), F.inline(F.array(struct_col)))
    )


def join_by_row_key(docs: DataFrame, results: DataFrame, *extra_cols: str) -> DataFrame:
    """Pack each document into a ``doc`` struct and left join ``results`` on the row key."""
    packed = docs.select(F.struct("*").alias("doc"), row_key(*extra_cols))
    return lookup(
        packed, broadcast_if_small(checkpoint_to_parquet(results)), ROW_KEY
    ).drop(ROW_KEY)


def unpack_doc(df: DataFrame) -> DataFrame:
    """Flatten the ``doc`` struct ahead of the other columns, which override same-named fields.

    Operators pack a document into one struct so that its columns cannot collide with theirs.
    """
    added_cols = [name for name in df.columns if name != "doc"]
    doc_fields = [
        name
        for name in df.schema["doc"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *[F.col("doc")[name].alias(name) for name in doc_fields], *added_cols
    )
