"""Rebuild the processed tables in batch using only the raw archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.events.decoding import to_processed_rows, valid_events
from orderlake.events.kinds import KINDS, EventKind
from orderlake.functions.times import utc_now
from orderlake.session import run_concurrently
from orderlake.sources.lake import write_processed
from orderlake.sources.store import Store, Table

REPLAYED_TABLES = {
    kind: Table(kind.table, schemas.schema(kind.schema, n_copies=schemas.BIGINT))
    for kind in KINDS
}


def deduplicate_archived_events(
    archive_df: DataFrame, kind: EventKind, known: DataFrame | None = None
) -> DataFrame:
    """Return one valid event of ``kind`` per key, with its archive count as ``n_copies``.

    The archive does not record arrival order, so the duplicate with the smallest values is kept,
    which makes replays deterministic. Keys present in ``known`` are excluded, using null-safe
    comparison.
    """
    events = valid_events(archive_df.select(F.col("json_str").alias("payload")), kind)
    value_columns = [
        c for c in kind.schema.names if c in events.columns and c not in kind.key
    ]
    keyed_df = events.select(*kind.key, F.struct(*value_columns).alias("values"))
    if known is not None:
        # Union known keys into the aggregation; an anti join would shuffle the events again.
        keyed_df = keyed_df.unionByName(
            known.select(*kind.key), allowMissingColumns=True
        )
    selected_values = F.when(F.every(F.isnotnull("values")), F.min("values"))
    return (
        keyed_df.groupBy(*kind.key)
        .agg(selected_values.alias("values"), F.count("*").alias("n_copies"))
        .where(F.isnotnull("values"))
        .select(*kind.key, "values.*", "n_copies", utc_now().alias("ingested_at"))
    )


def replay(archive_df: DataFrame, store: Store) -> None:
    """Overwrite all three ``REPLAYED_TABLES`` from ``archive_df`` in a single commit."""
    with store.change() as transaction:

        def rebuild_table(kind: EventKind) -> None:
            transaction.clear(REPLAYED_TABLES[kind])
            df = to_processed_rows(
                deduplicate_archived_events(archive_df, kind), kind, "n_copies"
            )
            write_processed(df, kind, transaction.add_folder(REPLAYED_TABLES[kind]))

        run_concurrently(store.spark, rebuild_table, KINDS)
