"""Surrogate key generation without an extra pass over the data."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_keys_after(last_key: int | Column) -> Column:
    """Generate unique keys above ``last_key``, increasing by partition and row, with gaps.

    Use this after the last shuffle before a write, where a retried task replaces all of its keys.
    Before a shuffle, a retry could reassign a key that was already sent downstream on another row.
    """
    return F.monotonically_increasing_id() + last_key + 1
