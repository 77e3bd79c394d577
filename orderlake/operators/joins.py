"""Equi-joins whose skewed keys adaptive query execution (AQE) can always split across tasks."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of eight-byte key hashes to broadcast.
_MOST_BROADCAST_KEYS = 5_000_000
_KEY_HASH = "_key_hash"


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, with ``table``.

    Spark splits a skewed join partition only if both sides were shuffled for that specific join
    and no downstream operator relies on its partitioning. Deduplicating on the key just before
    the join, or aggregating by it afterwards, silently disables this optimisation. Adding a hash
    of the key to the join keys gives the join its own partitioning, so it stays splittable.
    Spark still decides by size whether to broadcast either side.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    rows, table = _with_key_hash(rows, table, join_keys)
    return rows.join(table, [_KEY_HASH, *join_keys], how).drop(_KEY_HASH)


def left_join_many(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join ``rows`` with ``table`` when both sides may have skewed keys.

    AQE can split only the left side of a left join, but both sides of an inner join. With null
    keys handled separately, the inner join and the anti join share one shuffle of ``rows``.
    """
    has_key = reduce(and_, map(F.isnotnull, on))
    keyed = rows.where(has_key)
    unmatched = lookup(keyed, table.select(*on).distinct(), on, "left_anti")
    return lookup(keyed, table, on, "inner").unionByName(
        unmatched.unionByName(rows.where(~has_key)), allowMissingColumns=True
    )


def prefilter_by_join_keys(
    table: DataFrame, rows: DataFrame, *on: str, n_rows: int | None = None
) -> DataFrame:
    """Filter a large ``table`` by the join keys in ``rows`` to avoid shuffling unmatched rows.

    Uses a broadcast semi join on the key hashes. ``rows`` is counted first unless ``n_rows`` gives
    an upper bound. If there are too many keys to broadcast, ``table`` is returned unfiltered.
    """
    if (rows.count() if n_rows is None else n_rows) > _MOST_BROADCAST_KEYS:
        return table
    table, rows = _with_key_hash(table, rows, on)
    return table.join(F.broadcast(rows.select(_KEY_HASH)), _KEY_HASH, "left_semi").drop(
        _KEY_HASH
    )


@dataclass(frozen=True)
class Scope:
    """The ``rows`` a job is restricted to, with ``n_rows`` as an upper bound on their count.

    If ``rows`` is None, the scope is unrestricted.
    """

    rows: DataFrame | None = None
    n_rows: int | None = None

    @classmethod
    def of(cls, rows: DataFrame) -> "Scope":
        return cls(rows, rows.count())

    def narrow(self, table: DataFrame, *on: str) -> DataFrame:
        """Filter ``table`` to this scope by the keys ``on``, using ``prefilter_by_join_keys``."""
        return (
            table
            if self.rows is None
            else prefilter_by_join_keys(table, self.rows, *on, n_rows=self.n_rows)
        )


def lookup_as_of(
    rows: DataFrame, versions: DataFrame, on: str, date_col: str, since: str
) -> DataFrame:
    """As-of join each row to its key's latest version with ``since`` on or before ``date_col``.

    ``versions`` has one row per key and date, so the number of days bounds each window partition.
    Unmatched rows are kept, with null in ``since`` and the other version columns.
    """
    next_start = F.lead(since).over(Window.partitionBy(on).orderBy(since))
    rows, periods = _with_key_hash(
        rows, versions.withColumn("_until", next_start), [on]
    )
    periods = periods.withColumnsRenamed(
        {on: "_version_key", _KEY_HASH: "_version_hash"}
    )
    join_conditions = [
        F.col(_KEY_HASH) == F.col("_version_hash"),
        F.col(on) == F.col("_version_key"),
        F.col(since) <= F.col(date_col),
        F.col("_until").isNull() | (F.col(date_col) < F.col("_until")),
    ]
    joined = rows.join(periods, join_conditions, "left")
    return joined.drop(_KEY_HASH, "_version_hash", "_version_key", "_until")


def _with_key_hash(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for name in key:
        # Equal values of different types hash differently and would silently fail to match.
        if left_types[name] != right_types[name]:
            raise TypeError(
                f"cannot join {name}: {left_types[name]} with {right_types[name]}"
            )
    key_hash = F.xxhash64(*key)
    return left.withColumn(_KEY_HASH, key_hash), right.withColumn(_KEY_HASH, key_hash)
