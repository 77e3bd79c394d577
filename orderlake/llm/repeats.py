"""Removing every passage that has occurred before, found with suffix arrays.

One suffix array over the corpus would not fit anywhere, so the corpus is dealt out to many small
ones in a way that never separates equal windows of bytes:

1. Each window gets an anchor (see ``anchors``). Counting the anchors, without moving any text,
   clears the windows whose anchor occurs once in the corpus.
2. The other windows are cut out as segments and grouped by anchor. Copies of a segment shrink to
   the earliest before the shuffle, and a group that is still crowded is split by longer anchors.
3. Blocks of whole groups get a suffix array, in which equal windows are neighbours. The earliest
   of them is an original.
4. Every window that was neither cleared nor found to be an original is a repeat. So nothing is
   ever sent back to the copies of a passage, however many they are.

Hashes only decide where windows meet. Whether they are equal is decided on their bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.anchors import find_anchor_runs
from orderlake.llm.corpus import checkpoint_to_parquet, unpack_doc, text_or_empty
from orderlake.llm.expressions import span_gaps, let, merge_spans, array_or_empty, span
from orderlake.llm.ragged import Ragged, ranges, slices
from orderlake.llm.suffix_array import lcp_array, suffix_array
from orderlake.llm.tasks import Columns, map_groups, map_portions
from orderlake.operators.joins import lookup
from orderlake.sources.tables import union_all

_DOCUMENT_KEY = ["doc_id", "variant"]
_RUNS_SCHEMA = "doc_id long, variant int, start int, end int"
_SEGMENTS_SCHEMA = "anchor long, bytes binary, doc_id long, variant int, start int"
_MAX_SEGMENT_WINDOWS = 256


def with_repeats_removed(
    docs: DataFrame, window: int = 100, group_limit: int = 1024
) -> DataFrame:
    """Add ``removed_spans``, the maximal runs of repeated UTF-8 bytes, and ``kept_bytes``.

    A byte is removed if it lies in ``window`` bytes that also start earlier: in a document with
    a smaller id, or earlier in the same one. Windows may overlap, never cross documents, and are
    judged on the input. A cut can fall inside a character, which is why the rest is binary.

    Rows equal in id and text are one document and get the same result. Different texts under one
    id are ordered by a hash. A row with a null id has no place in the order: it stays whole and
    removes nothing elsewhere. ``group_limit`` bounds the segments that must meet in one task.
    """
    if window < 8 or group_limit < 1:
        raise ValueError(
            "a window needs at least 8 bytes, and a group at least one segment"
        )
    key = [F.col("doc_id").cast("long"), F.hash(text_or_empty()).alias("variant")]
    texts = docs.where(F.isnotnull("doc_id")).select(
        *key, text_or_empty().cast("binary").alias("bytes")
    )
    anchor_sizes = sorted({max(window * share // 24, 8) for share in (8, 16, 21, 24)})
    cleared = _collect_spans_by_document(
        _find_unique_anchor_runs(texts, window, anchor_sizes[0]), "cleared"
    )
    suspects = _candidate_spans(lookup(texts, cleared, _DOCUMENT_KEY), window)
    groups = _bounded_groups(suspects, window, anchor_sizes, group_limit)
    originals = map_groups(
        groups,
        "anchor",
        partial(_find_first_occurrences, window),
        _RUNS_SCHEMA,
        "bytes",
    )

    fresh = lookup(
        cleared,
        _collect_spans_by_document(originals, "originals"),
        _DOCUMENT_KEY,
        "full",
    )
    found = lookup(docs.select(F.struct("*").alias("doc"), *key), fresh, _DOCUMENT_KEY)
    return unpack_doc(_remove_repeats(found, window))


def _find_unique_anchor_runs(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """The runs of windows whose anchor occurs nowhere else."""

    def list_runs(batch: pa.RecordBatch) -> Columns:
        runs = find_anchor_runs(Ragged.of_binary(batch["bytes"]), window, anchor_bytes)
        documents = {name: batch[name].take(runs.text) for name in _DOCUMENT_KEY}
        counts = {"anchor": runs.anchor, "occurrences": 1 + runs.periodic}
        return documents | counts | {"start": runs.start, "end": runs.end}

    runs = map_portions(
        texts, list_runs, f"anchor long, occurrences int, {_RUNS_SCHEMA}", "bytes"
    )
    only = [F.min(name).alias(name) for name in (*_DOCUMENT_KEY, "start", "end")]
    return (
        runs.groupBy("anchor")
        .agg(F.sum("occurrences").alias("n"), *only)
        .where(F.col("n") == 1)
    )


def _collect_spans_by_document(runs: DataFrame, name: str) -> DataFrame:
    # A task holds few runs of any one document, so collecting before the shuffle would not pay.
    spans = merge_spans(F.collect_list(F.struct("start", "end"))).alias(name)
    return checkpoint_to_parquet(
        runs.repartition(*_DOCUMENT_KEY).groupBy(*_DOCUMENT_KEY).agg(spans)
    )


def _candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    def stretch(windows: Column) -> Column:
        content = _slice_bytes(F.col("bytes"), _to_byte_span(windows, window))
        return F.struct(windows["start"].alias("start"), content.alias("bytes"))

    uncleared = span_gaps(array_or_empty("cleared"), F.length("bytes") - window + 1)
    return texts.select(*_DOCUMENT_KEY, F.inline(F.transform(uncleared, stretch)))


def _bounded_groups(
    stretches: DataFrame, window: int, anchor_sizes: list[int], group_limit: int
) -> DataFrame:
    """Distinct segments with their ``anchor``. The longest anchor leaves only equal windows."""
    groups = []
    for anchor_bytes in anchor_sizes:
        cut = map_portions(
            stretches,
            partial(_extract_segments, window, anchor_bytes),
            _SEGMENTS_SCHEMA,
            "bytes",
        )
        earliest = F.min(F.struct(*_DOCUMENT_KEY, "start")).alias("earliest")
        segments = checkpoint_to_parquet(
            cut.groupBy("anchor", "bytes")
            .agg(earliest)
            .select("anchor", "bytes", "earliest.*")
        )
        if anchor_bytes == window:
            break
        sizes = segments.groupBy("anchor").count()
        crowded = checkpoint_to_parquet(
            sizes.where(F.col("count") > group_limit).select("anchor")
        )
        if crowded.isEmpty():
            break
        groups.append(lookup(segments, crowded, "anchor", "left_anti"))
        stretches = lookup(segments, crowded, "anchor", "left_semi")
    return union_all([*groups, segments])


def _extract_segments(window: int, anchor_bytes: int, batch: pa.RecordBatch) -> Columns:
    """The bytes of each run of windows. A long periodic run is cut into several segments."""
    stretches = Ragged.of_binary(batch["bytes"])
    runs = find_anchor_runs(stretches, window, anchor_bytes)
    parts = ranges(
        np.zeros_like(runs.start), -((runs.start - runs.end) // _MAX_SEGMENT_WINDOWS)
    )
    run = parts.owners
    row = runs.text[run]
    start = runs.start[run] + _MAX_SEGMENT_WINDOWS * parts.values
    n_bytes = np.minimum(runs.end[run] - start, _MAX_SEGMENT_WINDOWS) + window - 1
    return {name: batch[name].take(row) for name in _DOCUMENT_KEY} | {
        "anchor": runs.anchor[run],
        "bytes": slices(
            stretches.values, stretches.offsets[row] + start, n_bytes
        ).to_binary(),
        "start": batch["start"].to_numpy()[row] + start,
    }


def _find_first_occurrences(window: int, block: pa.RecordBatch) -> Columns:
    """The runs of windows in a block of segments that no earlier window of the block equals."""
    block = block.sort_by([(name, "ascending") for name in (*_DOCUMENT_KEY, "start")])
    segments = Ragged.of_binary(block["bytes"])
    data = segments.values
    suffixes = suffix_array(data, window)
    passage_heads = np.flatnonzero(lcp_array(data, suffixes, window) < window)

    # The block is in corpus order, so among equal windows the lowest position is the original.
    is_window = np.zeros(len(data), bool)
    is_window[ranges(segments.offsets[:-1], segments.lengths - window + 1).values] = (
        True
    )
    lowest = np.minimum.reduceat(
        np.where(is_window[suffixes], suffixes, len(data)), passage_heads
    )
    is_original = np.zeros(len(data), bool)
    is_original[lowest[lowest < len(data)]] = True

    starts, ends = np.flatnonzero(np.diff(is_original, prepend=False)).reshape(-1, 2).T
    row = np.searchsorted(segments.offsets, starts, "right") - 1
    shift = block["start"].to_numpy()[row] - segments.offsets[row]
    documents = {name: block[name].take(row) for name in _DOCUMENT_KEY}
    return documents | {"start": starts + shift, "end": ends + shift}


def _remove_repeats(found: DataFrame, window: int) -> DataFrame:
    content = F.coalesce("doc.text", F.lit("")).cast("binary")
    fresh = F.concat(array_or_empty("cleared"), array_or_empty("originals"))
    n_windows = F.when(F.isnull("doc_id"), 0).otherwise(F.length(content) - window + 1)
    removed = merge_spans(
        F.transform(span_gaps(fresh, n_windows), lambda run: _to_byte_span(run, window))
    )

    def rest(whole: Column) -> Column:
        kept = span_gaps(F.col("removed_spans"), F.length(whole))
        # Strings are joined byte by byte, whether or not they are valid UTF-8.
        return F.array_join(
            F.transform(kept, lambda one: _slice_bytes(whole, one).cast("string")), ""
        )

    marked = found.select("doc", removed.alias("removed_spans"))
    return marked.withColumn("kept_bytes", let(content, rest).cast("binary"))


def _to_byte_span(windows: Column, window: int) -> Column:
    """The bytes that a run of windows covers."""
    return span(windows["start"], windows["end"] + window - 1)


def _slice_bytes(content: Column, stretch: Column) -> Column:
    return F.substring(content, stretch["start"] + 1, stretch["end"] - stretch["start"])
