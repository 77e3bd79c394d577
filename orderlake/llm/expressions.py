"""Column expressions for text and spans. A span is a half-open range ``[start, end)``."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_TEXT_LENGTH = 2**31 - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it at every reference, and for every element inside an array
    function, which makes the cost quadratic in the text length.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def find_all(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of ``pattern``, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def deterministic_uniform(*keys: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on ``keys``."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def array_or_empty(array: Column | str) -> Column:
    return F.coalesce(array, F.array())


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def span_gaps(spans: Column, length: Column) -> Column:
    """Return the maximal ranges in ``[0, length)`` that no span covers, in order.

    The spans may overlap and be unsorted: with starts and ends sorted separately, there is a gap
    wherever the n-th end precedes the next start.
    """

    def find_gaps(bound_spans: Column) -> Column:
        ends = F.concat(F.array(F.lit(0)), F.sort_array(bound_spans["end"]))
        starts = F.concat(F.sort_array(bound_spans["start"]), F.array(length))
        return F.filter(
            F.zip_with(ends, starts, span), lambda gap: gap["start"] < gap["end"]
        )

    return let(spans, find_gaps)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, and return them in order."""
    return span_gaps(span_gaps(spans, F.lit(_MAX_TEXT_LENGTH)), F.lit(_MAX_TEXT_LENGTH))


def total_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def slice_by_span(array: Column, span_col: Column) -> Column:
    """Return the elements of ``array`` that fall within the span."""
    return F.slice(array, span_col["start"] + 1, span_col["end"] - span_col["start"])
