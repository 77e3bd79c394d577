"""Expressions for string columns in which both null and empty mean a missing value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions import as_column


def is_non_empty(text: Column | str) -> Column:
    """Return a filter condition matching strings that are neither null nor empty."""
    return as_column(text) != ""


def or_unknown(text: Column | str) -> Column:
    """Replace null or empty strings with 'unknown'."""
    return F.when(is_non_empty(text), as_column(text)).otherwise("unknown")


def normalised_word(text: Column | str) -> Column:
    """Trim and lowercase a status or payment type."""
    return F.lower(F.trim(text))
