"""Exact percentiles and medians, computed without collecting a group's values in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.ordered import with_running_sums


def percentiles(
    df: DataFrame, group_by: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Return ``n_values`` and each named percentile of the non-null ``value_col`` per group.

    Uses the nearest-rank method: the p-th percentile is the smallest value that is greater than
    or equal to at least p percent of the values.
    """

    def make_rank_condition(percent: int) -> Callable[[Column, Column], Column]:
        return lambda rank, total: rank * 100 >= total * percent

    return _select_by_rank(
        df,
        group_by,
        value_col,
        {name: make_rank_condition(p) for name, p in percents.items()},
    )


def medians(df: DataFrame, group_by: Sequence[str], value_col: str) -> DataFrame:
    """Return ``n_values`` and ``median`` per group, averaging the middle two for even counts."""
    conditions = {
        "lower": lambda rank, total: rank * 2 >= total,
        "upper": lambda rank, total: rank * 2 > total,
    }
    median = F.col("lower") / 2 + F.col("upper") / 2
    return _select_by_rank(df, group_by, value_col, conditions).select(
        *group_by, "n_values", median.alias("median")
    )


def _select_by_rank(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    conditions: Mapping[str, Callable[[Column, Column], Column]],
) -> DataFrame:
    histogram = df.groupBy(*group_by, value_col).count()
    ranked = with_running_sums(
        histogram, {"rank": F.col("count")}, [value_col], group_by
    )
    rank, total = F.col("rank"), F.col("rank_overall")
    agg_exprs = [
        F.min(F.when(condition(rank, total), F.col(value_col))).alias(name)
        for name, condition in conditions.items()
    ]
    return ranked.groupBy(*group_by).agg(F.max(total).alias("n_values"), *agg_exprs)
