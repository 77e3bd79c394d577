"""Helpers for running vectorized code on size-bounded chunks inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import orderlake
from orderlake.llm.ragged import lengths_to_offsets, run_start_mask
from orderlake.sources.folder import TemporaryFolder
from orderlake.sources.workspace import get_shared_folder

Columns = dict[str, np.ndarray | pa.Array | list]

CHUNK_BYTES = 1 << 20
_ROW_BYTES = 64
_library_shipped_to: WeakSet = WeakSet()


def make_text_udf(
    spark: SparkSession,
    step: Callable[[pa.Array], Columns],
    schema: str,
    portion_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``step`` to chunks of texts and returns a struct per text."""
    _ship_library(spark)
    arrow_schema = _arrow_schema(schema)

    def apply(texts: pa.Array) -> pa.Array:
        results = [step(texts[chunk]) for chunk in _chunk_slices(texts, portion_bytes)]
        return pa.concat_batches(
            [_to_record_batch(result, arrow_schema) for result in results]
        ).to_struct_array()

    return F.arrow_udf(apply, schema)


def map_portions(
    rows: DataFrame,
    step: Callable[[pa.RecordBatch], Columns],
    schema: str,
    bulk: str,
    portion_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``step`` to chunks of rows with about ``portion_bytes`` in the ``bulk`` column."""
    return map_partitions(
        rows,
        lambda batches: map(step, iter_chunks(batches, bulk, portion_bytes)),
        schema,
    )


def map_groups(
    rows: DataFrame,
    key: str,
    step: Callable[[pa.RecordBatch], Columns],
    schema: str,
    bulk: str,
) -> DataFrame:
    """Like ``map_portions``, but keep rows with the same integer ``key`` contiguous in one chunk.

    A chunk holds many groups to avoid per-group call overhead. The caller must bound group size.
    """

    def iter_group_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            batch = pa.concat_batches([*carryover, batch])
            chunks = _chunk_slices(
                batch[bulk], CHUNK_BYTES, run_start_mask(batch[key].to_numpy())
            )
            yield from (batch[chunk] for chunk in chunks[:-1])
            carryover = [batch[chunk] for chunk in chunks[-1:]]
        yield from carryover

    partitioned_df = rows.repartition(key).sortWithinPartitions(key)
    return map_partitions(
        partitioned_df, lambda batches: map(step, iter_group_chunks(batches)), schema
    )


def map_partitions(
    rows: DataFrame,
    step: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a ``step`` that yields column dicts instead of record batches."""
    _ship_library(rows.sparkSession)
    arrow_schema = _arrow_schema(schema)
    return rows.mapInArrow(
        lambda batches: (
            _to_record_batch(result, arrow_schema) for result in step(batches)
        ),
        schema,
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], bulk: str, portion_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of the ``bulk`` column. Oversized values are never split."""
    for batch in batches:
        yield from (batch[chunk] for chunk in _chunk_slices(batch[bulk], portion_bytes))


def _chunk_slices(
    bulk: pa.Array, chunk_bytes: int, can_start_chunk: np.ndarray | None = None
) -> list[slice]:
    byte_offsets = lengths_to_offsets(
        pc.binary_length(bulk).fill_null(0).to_numpy() + _ROW_BYTES
    )
    starts = (
        np.arange(len(bulk))
        if can_start_chunk is None
        else np.flatnonzero(can_start_chunk)
    )
    starts = starts[run_start_mask(byte_offsets[starts] // chunk_bytes)]
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(bulk)])]


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns, schema)


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it."""
    package_dir = Path(orderlake.__file__).parent
    if spark.sparkContext in _library_shipped_to or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = TemporaryFolder(spark, get_shared_folder(spark), "orderlake-code")
    zip_name = f"{folder.name}.zip"
    folder.write_new(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(folder / zip_name)
    _library_shipped_to.add(spark.sparkContext)
