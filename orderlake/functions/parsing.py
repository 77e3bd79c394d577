"""Lenient parsers for feed strings: invalid input returns null, regardless of ANSI mode.

Each cast is guarded by a regex, because Spark's casts also accept strings that are not valid
feed values ('1d' as a number, '10:00' as a timestamp on the current date).
"""

from string import whitespace

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.times import to_utc

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})"
_DECIMAL_PATTERN = r"(\d+\.?\d*|\.\d+)"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^\s*({pattern})\s*$")


def read_time(text: Column) -> Column:
    """Parse an ISO date with an optional time after a space or T. Assume UTC without an offset."""
    return F.when(
        _matches_pattern(text, f"{_DATE_PATTERN}({_TIME_PATTERN})?"),
        text.try_cast("timestamp_ntz"),
    ).when(
        _matches_pattern(text, _DATE_PATTERN + _TIME_PATTERN + _TIMEZONE_PATTERN),
        to_utc(text.try_cast("timestamp_ltz")),
    )


def read_int(text: Column) -> Column:
    """Parse a plain decimal and truncate it to an int ('1.9' is 1); null on 32-bit overflow."""
    # Truncate the string before casting so that a long fractional part cannot round up.
    truncated = F.concat(
        F.substring_index(F.btrim(text, F.lit(whitespace)), ".", 1), F.lit(".0")
    )
    return (
        F.when(_matches_pattern(text, f"[+-]?{_DECIMAL_PATTERN}"), truncated)
        .try_cast("double")
        .try_cast("int")
    )


def read_number(text: Column) -> Column:
    """Parse a double from decimal or scientific notation, NaN or infinity."""
    is_numeric = _matches_pattern(text, rf"[+-]?{_DECIMAL_PATTERN}([eE][+-]?\d+)?")
    # The JSON reader wraps an unquoted NaN or Infinity in quotes.
    is_nan_or_inf = _matches_pattern(text, r'(?i)"?(nan|[+-]?inf(inity)?)"?')
    return (
        F.when(is_numeric, text)
        .when(is_nan_or_inf, F.translate(text, '"', ""))
        .try_cast("double")
    )
