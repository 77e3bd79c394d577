"""Deduplication of event streams, with checkpointed state that survives restarts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.times import utc_now
from orderlake.sources.bus import get_ordering_column


def deduplicate_keep_first(
    events_df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return an update-mode stream that emits each key once, with its first record's values.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch and shuffle all duplicates
    of a key to one task. An aggregation selects by sequence number and reduces duplicates
    map-side. It re-emits a key in every batch containing a duplicate, so keys seen in earlier
    batches are filtered out. ``ingested_at`` is the processing time of the key's first batch.
    """
    ordering_col = get_ordering_column(events_df)
    return (
        events_df.select(
            *key_cols, *value_cols, ordering_col, utc_now().alias("_batch_time")
        )
        .groupBy(*key_cols)
        .agg(
            F.min_by(F.struct(*value_cols), ordering_col).alias("_first"),
            F.min("_batch_time").alias("ingested_at"),
            F.max("_batch_time").alias("_last_seen"),
        )
        .where(F.col("ingested_at") == F.col("_last_seen"))
        .select(*key_cols, "_first.*", "ingested_at")
    )
