"""Exactly-once sinks for ``foreachBatch``, which may replay a batch after a failure."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake.sources.folder import Folder, OwnedFolder
from orderlake.sources.store import Transaction, Store, Table
from orderlake.streaming import runner


class FileSink:
    """Appends batches to a plain directory idempotently, so readers never see a row twice.

    ``write`` writes each batch to a hidden subdirectory. A commit marker then records the
    successful attempt, and only that attempt's files are published, by this run or the next. The
    sink deletes its own emptied subdirectories, and each of its markers once a later batch confirms
    completion. ``on_publish`` is called with the partition directories that received new files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        write: Callable[[DataFrame, str], None],
        on_publish: Callable[[set[str]], None] | None = None,
    ):
        self._folder = Folder(spark, path)
        self._write = write
        self._announce = on_publish
        self._withdraw_last_receipt = lambda: None
        self._folder.create()

    def add(self, batch: DataFrame, batch_id: int | str) -> None:
        """Append a batch unless it is already committed."""
        if self.finish(batch_id):
            _drain(batch)
            return
        attempt_dir = OwnedFolder(batch.sparkSession, self._folder.path, "_incoming")
        self._write(batch, attempt_dir.path)
        self._withdraw_last_receipt()
        self._withdraw_last_receipt = self._folder.write_new(
            f"_batches/{batch_id}", attempt_dir.name
        )
        self._reveal(attempt_dir.name)
        attempt_dir.discard()

    def finish(self, batch_id: int | str) -> bool:
        """Return whether a batch is committed, publishing any of its pending files if so."""
        if is_committed := self._folder.exists(f"_batches/{batch_id}"):
            self._reveal(self._folder.read_text(f"_batches/{batch_id}"))
        return is_committed

    def _reveal(self, attempt_name: str) -> None:
        moved_files = self._folder.move_up(attempt_name)
        if self._announce:
            self._announce(
                {name.partition("/")[0] for name in moved_files if "=" in name}
            )


def migrate_committed_batches(source: Folder, target: Folder) -> None:
    """Publish committed ``FileSink`` batches in ``source`` and copy their markers to ``target``."""
    for batch_id in source.names_in("_batches"):
        if not batch_id.endswith(".draft"):
            attempt_name = source.read_text(f"_batches/{batch_id}")
            source.move_up(attempt_name)
            target.write_new(f"_batches/{batch_id}", attempt_name)


def start_transactional_sink(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Apply each batch to a store in a single transaction, committed together with the batch ID."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if store.snapshot().covers(batch_id):
            _drain(batch)
            return
        with store.change(batch_id) as txn:
            process_batch(txn, batch)

    writer = runner.for_each_batch(stream, write_batch)
    return runner.start(writer, store.checkpoint, every)


def start_upsert_sink(
    stream: DataFrame,
    store: Store,
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Transform each batch, pre-aggregate it with ``table.merge`` and upsert it into ``table``.

    The table holds the state, so there is no watermark and late records are never dropped.
    """

    def upsert(txn: Transaction, batch: DataFrame) -> None:
        txn.append(table, table.merge(transform(batch)))

    return start_transactional_sink(stream, store, upsert, every)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch within the context to avoid rereading and reparsing it on each use."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def _drain(batch: DataFrame) -> None:
    """Run a replayed batch through a no-op sink, as its streaming state must still be committed."""
    batch.write.format("noop").mode("append").save()
