"""Deterministic random sampling with an exact sample size."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import get_shuffle_partitions

_COPIES_PER_TASK = 100_000


def shuffled_sample(
    df: DataFrame, sample_size: int, position: str, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` rows without replacement, or all rows if there are fewer.

    The ``position`` column numbers the sample in random order. Each row's sort key is a hash of
    the seed, its content and its index among identical rows, so the sample is unaffected by file
    layout or retries, and duplicates are sampled independently.
    """
    hashed_df = _number_duplicates(df).withColumn(
        "_lot", F.xxhash64(F.lit(seed), *df.columns, "_copy")
    )
    # Prefilter to about ``sample_size`` plus ten standard deviations to keep the final sort small.
    n_candidates = sample_size + 10 * math.sqrt(sample_size) + 100
    hash_fraction = F.col("_lot") / 2.0**64 + 0.5
    sort_cols = ["_lot", *df.columns]
    return (
        hashed_df.where(
            hash_fraction * df.select(F.count("*")).scalar() <= n_candidates
        )
        .orderBy(*sort_cols)
        .limit(sample_size)
        .select(
            F.row_number()
            .over(Window.orderBy(*sort_cols))
            .cast("long")
            .alias(position),
            "*",
        )
        .drop("_lot", "_copy")
    )


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Number identical rows from 1 in ``_copy``, exploding large groups across several tasks."""
    chunk_start = F.col("_first")
    count = F.col("_count")
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_count"))
    chunks = row_counts.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), count, F.lit(_COPIES_PER_TASK)))
    )
    is_large = count > _COPIES_PER_TASK
    n_partitions = get_shuffle_partitions(df.sparkSession)
    rebalanced = chunks.where(~is_large).unionByName(
        chunks.where(is_large).repartition(n_partitions, chunk_start)
    )
    chunk_end = F.least(chunk_start + (_COPIES_PER_TASK - 1), count)
    return rebalanced.select(
        *df.columns, F.explode(F.sequence(chunk_start, chunk_end)).alias("_copy")
    )
