"""Deduplicate by key using aggregation, so each task reduces its duplicates before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key_cols: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key.

    Null keys compare equal. Tied rows must be exact duplicates.
    """
    return _pick(df, key_cols, order_by, F.min_by)


def last_per_key(df: DataFrame, key_cols: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key.

    Null keys compare equal. Tied rows must be exact duplicates.
    """
    return _pick(df, key_cols, order_by, F.max_by)


def first_with_counts(
    df: DataFrame, key_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Deduplicate like ``first_per_key`` and add duplicate counts for each key.

    ``n_removed`` counts dropped rows. ``n_versions`` counts distinct rows, ignoring ``order_by``.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, order_by)]
    versions = df.groupBy(*key_cols, *value_cols).agg(
        F.min(order_by).alias(order_by), F.count("*").alias("_n")
    )
    return versions.groupBy(*key_cols).agg(
        *[F.min_by(name, order_by).alias(name) for name in (*value_cols, order_by)],
        (F.sum("_n") - 1).alias("n_removed"),
        F.count("*").alias("n_versions"),
    )


def _pick(
    df: DataFrame, key_cols: Sequence[str], order_by: str, agg_fn: Callable
) -> DataFrame:
    # Aggregate each column rather than one struct, so unused columns can be pruned at the scan.
    agg_exprs = [
        agg_fn(name, order_by).alias(name)
        for name in df.columns
        if name not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*agg_exprs)
