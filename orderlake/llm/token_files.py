"""Write a corpus as compressed token ids for training, and read it back.

A token folder holds three Parquet tables, so that Spark can commit them on any file system:

``ranks``
    ``rank``, ``token_id`` and ``n``: token ids ranked by descending frequency, then by id.
``shards``
    One row per document, with files in corpus order: ``shard``, ``doc_id``, ``offset`` (the token
    offset within the shard), ``n_tokens``, and the token ranks encoded as the two ``vbyte``
    streams, ``control`` and ``data``. The 256 most frequent tokens take one data byte each.
``index``
    ``shard``, ``start`` (its global token offset), ``n_tokens`` and ``tokenizer_sha256``. It is
    written last, so its presence marks the folder as complete.
"""

import os
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm import vbyte
from orderlake.llm.corpus import checkpoint_to_parquet, text_or_empty
from orderlake.llm.pieces import CHUNK_BYTES, CachedPieceEncoder, SharedTokenizer
from orderlake.llm.ragged import Ragged
from orderlake.llm.tasks import Columns, iter_chunks, map_partitions, map_portions
from orderlake.sources.workspace import scratch_scope

_SHARDS_SCHEMA = (
    "shard int, doc_id long, offset long, n_tokens long, control binary, data binary"
)
_PROBE_TEXT = "One  two\n\nthree's \t 45, é\n six "


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_token_id: int,
    order_by: Sequence[Column | str] = ("doc_id",),
) -> None:
    """Tokenise each document, append ``eos_token_id``, and write the token tables to ``folder``.

    ``folder`` must not already contain them. ``tokenizer_path`` must point to a ``tokenizers``
    file whose tokenizer splits on whitespace. No special tokens are added and nothing is
    truncated. Null or empty text yields only ``eos_token_id``.

    Rows are sorted ascending by ``order_by``, nulls first, with ties broken by content. Duplicate
    rows are kept and other columns are ignored. Empty input produces a folder with no documents.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer.read(spark, tokenizer_path)
    encoder = LibraryEncoder(tokenizer.definition.value)
    encoder.require_splitting_at_white_space()
    vocab_size = max(encoder.n_ids, eos_token_id + 1)
    id_dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")

    with scratch_scope():
        tokenised = checkpoint_to_parquet(
            _tokenise(docs, order_by, tokenizer, eos_token_id, id_dtype)
        )
        _ranks(tokenised, vocab_size, id_dtype).write.parquet(f"{folder}/ranks")
        ids_by_rank = _read_ids_by_rank(spark, folder)
        ranks_by_id = np.zeros(vocab_size, np.uint32)
        ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
        shards = _encode_shards(tokenised, ranks_by_id, id_dtype)
        shards.write.parquet(f"{folder}/shards", compression="zstd")

    # The unpartitioned window only processes one row per shard.
    by_shard = (
        spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards").groupBy("shard")
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    index = by_shard.agg(F.sum("n_tokens").alias("n_tokens")).withColumn("start", start)
    index.withColumn("tokenizer_sha256", F.lit(tokenizer.sha256)).write.parquet(
        f"{folder}/index"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds its token ids as little-endian
    unsigned 32-bit integers.
    """
    ids_by_rank = _read_ids_by_rank(spark, folder)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        control = Ragged.of_binary(batch["control"])
        data = Ragged.of_binary(batch["data"])
        ranks = vbyte.decode(control, data, batch["n_tokens"].to_numpy())
        ids = Ragged(ids_by_rank[ranks.values], ranks.offsets).to_binary()
        return {name: batch[name] for name in ("doc_id", "start", "n_tokens")} | {
            "ids": ids
        }

    shard_starts = spark.read.parquet(f"{folder}/index").select("shard", "start")
    df = (
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(f"{folder}/shards")
        .join(F.broadcast(shard_starts), "shard")
    )
    df = df.withColumn("start", F.col("start") + F.col("offset"))
    return map_portions(
        df, decode_batch, "doc_id long, start long, n_tokens long, ids binary", "data"
    )


class LibraryEncoder:
    """Encodes pieces of text as token ids using the ``tokenizers`` library."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        self.n_ids = max(self._library.get_vocab().values()) + 1

    def __call__(self, pieces: list[str]) -> Ragged:
        encoded = [
            encoding.ids
            for encoding in self._library.encode_batch_fast(
                pieces, add_special_tokens=False
            )
        ]
        ids = np.array([token for tokens in encoded for token in tokens], np.int32)
        return Ragged.of_lengths(ids, np.fromiter(map(len, encoded), np.int64))

    def require_splitting_at_white_space(self) -> None:
        piecewise_ids = CachedPieceEncoder(self).token_ids(pa.array([_PROBE_TEXT]))
        if not np.array_equal(piecewise_ids.values, self([_PROBE_TEXT]).values):
            raise ValueError(
                "the tokenizer must split texts at white space before it merges"
            )


def _tokenise(
    docs: DataFrame,
    order_by: Sequence[Column | str],
    tokenizer: SharedTokenizer,
    eos_token_id: int,
    id_dtype: np.dtype,
) -> DataFrame:
    def tokenise_batch(batch: pa.RecordBatch) -> Columns:
        tokens = tokenizer.table(LibraryEncoder).token_ids(batch["text"])
        ids_with_eos = np.insert(
            tokens.values.astype(id_dtype), tokens.offsets[1:], eos_token_id
        )
        ids = Ragged.of_lengths(ids_with_eos, tokens.lengths + 1).to_binary()
        return {"doc_id": batch["doc_id"], "place": batch["place"], "ids": ids}

    sort_cols = [F.col(key) if isinstance(key, str) else key for key in order_by]
    sort_cols += [F.col("doc_id"), F.xxhash64(text_or_empty())]
    sort_key = F.struct(
        *[key.alias(f"key_{i}") for i, key in enumerate(sort_cols)]
    ).alias("place")
    text = F.make_valid_utf8(text_or_empty()).alias("text")
    df = docs.select(F.col("doc_id").cast("long"), sort_key, text)
    schema = (
        f"doc_id long, place {df.schema['place'].dataType.simpleString()}, ids binary"
    )
    # A unique id per row lets range partitioning split duplicate rows across partitions.
    tokenised = map_portions(df, tokenise_batch, schema, "text", CHUNK_BYTES)
    return tokenised.withColumn("serial", F.monotonically_increasing_id())


def _ranks(tokenised: DataFrame, vocab_size: int, id_dtype: np.dtype) -> DataFrame:
    """Rank token ids by descending frequency.

    Counts are pre-aggregated per task, and the window is bounded by the vocabulary size.
    """

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in iter_chunks(batches, "ids"):
            counts += np.bincount(
                Ragged.of_binary(batch["ids"], id_dtype).values, minlength=vocab_size
            )
        yield {"token_id": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_partitions(
        tokenised.select("ids"), count_tokens, "token_id long, n long"
    )
    rank = F.row_number().over(Window.orderBy(F.desc("n"), "token_id")) - 1
    return (
        partial_counts.groupBy("token_id")
        .agg(F.sum("n").alias("n"))
        .select(rank.alias("rank"), "*")
    )


def _encode_shards(
    tokenised: DataFrame, ranks_by_id: np.ndarray, id_dtype: np.dtype
) -> DataFrame:
    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        token_offset = 0
        for batch in iter_chunks(batches, "ids"):
            ids = Ragged.of_binary(batch["ids"], id_dtype)
            control, data = vbyte.encode(Ragged(ranks_by_id[ids.values], ids.offsets))
            yield {
                "shard": batch["shard"],
                "doc_id": batch["doc_id"],
                "offset": token_offset + ids.offsets[:-1],
                "n_tokens": ids.lengths,
                "control": control.to_binary(),
                "data": data.to_binary(),
            }
            token_offset += ids.offsets[-1]

    sort_cols = [f"place.{name}" for name in tokenised.schema["place"].dataType.names]
    sorted_df = tokenised.repartitionByRange(*sort_cols, "serial").sortWithinPartitions(
        *sort_cols
    )
    sharded_df = sorted_df.select(
        F.spark_partition_id().alias("shard"), "doc_id", "ids"
    )
    return map_partitions(sharded_df, encode_partition, _SHARDS_SCHEMA)


def _read_ids_by_rank(spark: SparkSession, folder: str) -> np.ndarray:
    """Collect token ids to the driver in rank order. The vocabulary size bounds the row count."""
    ranks = spark.read.parquet(f"{folder}/ranks").toArrow().sort_by("rank")
    return ranks["token_id"].to_numpy().astype("<u4")
