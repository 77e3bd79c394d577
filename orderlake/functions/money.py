"""Exact decimal arithmetic on monetary amounts that were staged as doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions import as_column
from orderlake.schemas import AMOUNT, TOTAL


def to_amount(value: Column | str) -> Column:
    """Round half up to cents; return null if the value is NaN or overflows decimal(18,2)."""
    return as_column(value).try_cast(AMOUNT)


def sum_amounts(value: Column | str) -> Column:
    """Sum a column as decimal amounts, treating null or invalid values as 0."""
    return total_or_zero(F.sum(to_amount(value)))


def total_or_zero(value: Column | str) -> Column:
    """Cast a decimal to the ``TOTAL`` type, replacing null with 0."""
    return F.coalesce(value, F.lit(0)).cast(TOTAL)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def is_finite(value: Column | str) -> Column:
    """Check that the value is neither NaN nor infinite."""
    return F.abs(value) < float("inf")
