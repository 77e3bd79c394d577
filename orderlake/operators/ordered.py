"""Window functions that scale to groups of any size, up to the whole table.

A standard window sorts each group in a single task. These functions range-partition the rows by
(group, order) into evenly sized slices and run the window within each slice. State that crosses
slice boundaries is computed separately and joined back. It has at most two rows per slice, so
it is safe to broadcast. ``order_by`` must be unique within a group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import get_shuffle_partitions
from orderlake.sources.workspace import materialize

_SLICE = "_slice"
_GROUP = "_group"


def with_running_sums(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add each value's inclusive running sum as ``name`` and group total as ``name_overall``."""

    def add_offset(local_sum: Column, offset: Column) -> Column:
        return local_sum + F.coalesce(offset, F.lit(0))

    return _with_running_aggregates(df, values, order_by, group_by, F.sum, add_offset)


def with_running_maxima(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add each value's running maximum and group maximum, named as in ``with_running_sums``."""
    return _with_running_aggregates(df, values, order_by, group_by, F.max, F.greatest)


def with_row_numbers(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add consecutive row numbers from 1. Rows are partitioned and numbered in one shuffle."""
    id_cols = {
        _SLICE: F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    sliced = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(id_cols)
    )
    slice_stats = sliced.groupBy(_SLICE).agg(
        F.count("*").alias("size"), F.max(output_col).alias("last")
    )
    offset = F.sum("size").over(Window.orderBy(_SLICE)) - F.col("last")
    with_offsets = sliced.join(
        F.broadcast(slice_stats.select(_SLICE, offset.alias("_shift"))), _SLICE
    )
    return with_offsets.select(
        *df.columns, (F.col(output_col) + F.col("_shift")).alias(output_col)
    )


def with_previous(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    group_by: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct of the preceding row's ``columns``, null on a group's first row."""
    sliced = _range_partition(df, order_by, group_by)
    row = F.struct(_GROUP, F.struct(*columns).alias("columns"))
    last_rows = sliced.groupBy(_SLICE).agg(
        F.max_by(row, F.struct(_GROUP, *order_by)).alias("_end")
    )
    boundary_rows = last_rows.select(
        _SLICE, F.lag("_end").over(Window.orderBy(_SLICE)).alias("_end")
    )

    slice_window = Window.partitionBy(*group_by, _SLICE).orderBy(*order_by)
    boundary_value = F.when(
        F.col("_end")[_GROUP] == F.col(_GROUP), F.col("_end.columns")
    )
    return (
        _repartition_by_slice(sliced)
        .withColumn("previous", F.lag(F.struct(*columns)).over(slice_window))
        .join(F.broadcast(boundary_rows), _SLICE, "left")
        .withColumn("previous", F.coalesce("previous", boundary_value))
        .drop(_SLICE, _GROUP, "_end")
    )


def _with_running_aggregates(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[Column | str],
    group_by: Sequence[str],
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    sliced = _range_partition(df.withColumns(dict(values)), order_by, group_by)
    group_window = Window.partitionBy(_GROUP)

    def aggregate_preceding_slices(slice_order: Column) -> Column:
        preceding = group_window.orderBy(slice_order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return F.struct(*[agg_fn(name).over(preceding).alias(name) for name in values])

    boundary_aggs = (
        sliced.groupBy(_SLICE, _GROUP)
        .agg(*[agg_fn(name).alias(name) for name in values])
        .select(
            _SLICE,
            _GROUP,
            aggregate_preceding_slices(F.asc(_SLICE)).alias("_before"),
            aggregate_preceding_slices(F.desc(_SLICE)).alias("_after"),
            F.count("*").over(group_window).alias("_slices"),
        )
        .where(F.col("_slices") > 1)
    )

    slice_window = Window.partitionBy(*group_by, _SLICE)
    running_window = slice_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_aggs, final_aggs = {}, {}
    for name in values:
        overall_col = f"{name}_overall"
        before = F.col("_before")[name]
        after = F.col("_after")[name]
        local_aggs |= {
            name: agg_fn(name).over(running_window),
            overall_col: agg_fn(name).over(slice_window),
        }
        final_aggs[name] = combine_fn(F.col(name), before)
        final_aggs[overall_col] = combine_fn(
            combine_fn(F.col(overall_col), before), after
        )
    return (
        _repartition_by_slice(sliced)
        .withColumns(local_aggs)
        .join(F.broadcast(boundary_aggs), [_SLICE, _GROUP], "left")
        .withColumns(final_aggs)
        .drop(_SLICE, _GROUP, "_before", "_after", "_slices")
    )


def _range_partition(
    df: DataFrame, order_by: Sequence[Column | str], group_by: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to give all readers the same slices.
    id_cols = {
        _SLICE: F.spark_partition_id(),
        _GROUP: F.struct(*group_by) if group_by else F.lit(0),
    }
    return materialize(df.repartitionByRange(*group_by, *order_by).withColumns(id_cols))


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Partition by slice id, as hashing would give some tasks several slices and others none."""
    return sliced.repartitionById(get_shuffle_partitions(sliced.sparkSession), _SLICE)
