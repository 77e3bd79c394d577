"""Reconcile stored data across layers to detect missing, duplicate or unexpected events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.events.decoding import valid_events
from orderlake.events.kinds import KINDS
from orderlake.schemas import EVENT_KEY
from orderlake.sources.lake import Lake
from orderlake.sources.tables import read_table, union_all

_LAYERS = ("archived", "processed", "staged")


def reconcile(lake: Lake) -> DataFrame:
    """Return per-layer row counts and a ``verdict`` for every business key in any layer.

    A key is 'sound' if it has a valid archived event and exactly one row in each downstream layer.
    During ingestion, recent keys show as 'not_processed' or 'not_staged' until the layers catch up.
    """
    # List downstream files first so that those layers never appear ahead of upstream ones.
    staged = [
        (kind, read_table(lake.spark, lake.staging, kind.staging_table))
        for kind in KINDS
    ]
    processed = [(kind, lake.read_processed(kind)) for kind in KINDS]
    keys_by_layer = {
        "staged": union_all(df.select(*kind.event_key()) for kind, df in staged),
        "processed": union_all(df.select(*kind.event_key()) for kind, df in processed),
        "archived": valid_events(lake.read_raw().toDF("payload")).select(*EVENT_KEY),
    }
    n_archived, n_processed, n_staged = (F.col(f"n_{layer}") for layer in _LAYERS)
    status = (
        F.when(n_archived == 0, "not_archived")
        .when(n_processed == 0, "not_processed")
        .when(n_staged == 0, "not_staged")
        .when((n_processed > 1) | (n_staged > 1), "repeated")
        .otherwise("sound")
    )
    return (
        union_all(
            df.withColumn("layer", F.lit(layer)) for layer, df in keys_by_layer.items()
        )
        .groupBy(*EVENT_KEY)
        .agg(
            *[
                F.count_if(F.col("layer") == layer).alias(f"n_{layer}")
                for layer in _LAYERS
            ]
        )
        .withColumn("verdict", status)
    )


def summarize_reconciliation(reconciled_df: DataFrame) -> DataFrame:
    """Aggregate key counts and per-layer row counts by event type and verdict."""
    totals = [F.sum(f"n_{layer}").alias(f"n_{layer}") for layer in _LAYERS]
    return reconciled_df.groupBy("event_type", "verdict").agg(
        F.count("*").alias("n_keys"), *totals
    )
