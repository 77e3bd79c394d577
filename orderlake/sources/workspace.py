"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import is_local
from orderlake.sources.folder import TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage at files in the shared folder, so a lost executor only costs a
    re-read, and every later use sees the same rows and benefits from column pruning.
    """
    spark = df.sparkSession
    folder = TemporaryFolder(spark, get_shared_folder(spark), "orderlake-scratch")
    if scope := _scope.get():
        scope.callback(folder.discard)
    df.write.mode("append").parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in the block on exit, for jobs that run indefinitely."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
