"""Mergeable quantile sketches stored as DataFrames of bucket counts.

Non-negative values are counted in logarithmic buckets, following Masson et al., "DDSketch"
(2019). Sketches merge by summing counts, so results are deterministic regardless of
partitioning or recomputation. Values up to one billion need at most 1,300 buckets.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The error of a quantile is at most RELATIVE_ERROR * (value + UNIT).
RELATIVE_ERROR = 0.01
UNIT = 0.01

_BUCKET_WIDTH = 2 * math.log1p(RELATIVE_ERROR)


def build_sketches(df: DataFrame, key_cols: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per key, as rows of ``bucket`` and ``n``. Null values are ignored."""
    bucket = (
        F.round(F.log1p(F.col(value_col) / UNIT) / _BUCKET_WIDTH)
        .cast("int")
        .alias("bucket")
    )
    return (
        df.where(F.isnotnull(value_col))
        .groupBy(*key_cols, bucket)
        .agg(F.count("*").alias("n"))
    )


def merge_sketches(sketches_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge sketches grouped by ``key_cols``."""
    return sketches_df.groupBy(*key_cols, "bucket").agg(F.sum("n").alias("n"))


def read_quantiles(
    sketches_df: DataFrame, key_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the count ``n`` and the named quantiles for each key.

    A quantile is the smallest bucket value whose cumulative fraction reaches its probability.
    """
    key_window = Window.partitionBy(*key_cols)
    cdf = F.sum("n").over(key_window.orderBy("bucket")) / F.sum("n").over(key_window)
    bucket_value = UNIT * F.expm1(F.col("bucket") * _BUCKET_WIDTH)
    quantiles = [
        F.min(F.when(F.col("reached") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    ]
    cumulative_df = sketches_df.withColumn("reached", cdf)
    return cumulative_df.groupBy(*key_cols).agg(F.sum("n").alias("n"), *quantiles)
