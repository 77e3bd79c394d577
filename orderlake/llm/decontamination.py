"""Detection and removal of benchmark contamination in training documents.

Both sides are normalised the same way: A to Z are lower-cased, and text is split into words on
non-alphanumeric ASCII characters. Matching therefore ignores case, punctuation and line breaks.

The corpus's word windows (n-grams) are about ten times its size, so they are never shuffled. Each
is looked up in a broadcast hash set, and only the matches are built into strings and verified.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.corpus import (
    ROW_KEY,
    join_by_row_key,
    broadcast_if_small,
    row_key,
    checkpoint_to_parquet,
    unpack_doc,
    text_or_empty,
)
from orderlake.llm.expressions import (
    ascii_lower,
    slice_by_span,
    find_all,
    span_gaps,
    let,
    merge_spans,
    array_or_empty,
    span,
)
from orderlake.operators.joins import lookup
from orderlake.sources.tables import union_all

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = r"[a-zA-Z0-9\P{ASCII}]+"

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 256 << 20
# Approximate size of one entry in an executor's broadcast hash table.
_BYTES_PER_HASH = 64


def with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    most_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` and ``item_ids`` to every document.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    ``hit_spans`` holds the merged, zero-based word ranges where a document matches any window,
    and ``item_ids`` the sorted, distinct ids of the matched items. Texts without words match
    nothing. An item with a null id produces hits but is omitted from ``item_ids``.

    If the benchmark hashes exceed ``most_broadcast_bytes``, they are broadcast in chunks, with one
    scan of the documents per chunk. The result is the same.
    """
    hits = _find_hits(docs, benchmark, window_words, most_broadcast_bytes)
    n_words = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    joined = join_by_row_key(docs.withColumn("n_words", n_words), hits)
    return unpack_doc(
        joined.withColumns(
            {name: array_or_empty(name) for name in ("hit_spans", "item_ids")}
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows with no benchmark hits unchanged, preserving duplicates."""
    joined = join_by_row_key(
        docs, _find_hits(docs, benchmark, window_words, MAX_BROADCAST_BYTES)
    )
    return joined.where(F.isnull("hit_spans")).select("doc.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove each matched word and its trailing separators from ``text``, keeping all rows.

    Texts without hits, including null texts, are left unchanged.
    """
    joined = join_by_row_key(
        docs, _find_hits(docs, benchmark, window_words, MAX_BROADCAST_BYTES)
    )
    text = F.col("doc.text")
    hit_spans = F.col("hit_spans")

    def concat_clean_words(words: Column) -> Column:
        segments = F.transform(
            span_gaps(hit_spans, F.size(words)), lambda gap: slice_by_span(words, gap)
        )
        return F.array_join(F.flatten(segments), "")

    clean_text = F.concat(
        F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0),
        let(find_all(text, f"{_WORD_PATTERN}[{_SEPARATORS}]*"), concat_clean_words),
    )
    clean_doc = F.col("doc").withField(
        "text", F.when(hit_spans.isNull(), text).otherwise(clean_text)
    )
    return joined.select(clean_doc.alias("doc")).select("doc.*")


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, width: int, most_bytes: int
) -> DataFrame:
    """Return ``hit_spans`` and ``item_ids`` by row key for documents with at least one hit."""
    items = benchmark.select("item_id", _words())
    benchmark_windows = checkpoint_to_parquet(
        _windows(items.withColumn("n", F.least(F.size("words"), F.lit(width))), width)
        .groupBy("hash", "n", "wording")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )

    # Scan each text once per distinct window length in the benchmark.
    lengths, n_hashes = benchmark_windows.agg(
        F.sort_array(F.collect_set("n")), F.count("*")
    ).first()
    doc_words = docs.select(row_key(), _words()).withColumn(
        "n", F.explode(F.lit(lengths or [width]))
    )
    n_chunks = math.ceil(n_hashes / max(most_bytes // _BYTES_PER_HASH, 1))
    candidates = _filter_by_hashes(
        _windows(doc_words, width), benchmark_windows.select("hash"), n_chunks
    )

    item_lookup = broadcast_if_small(
        benchmark_windows.select("wording", "item_ids"), most_bytes
    )
    return (
        lookup(candidates, item_lookup, "wording", "inner")
        .groupBy(ROW_KEY)
        .agg(
            merge_spans(
                F.collect_set(span(F.col("at"), F.col("at") + F.col("n")))
            ).alias("hit_spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )


def _filter_by_hashes(
    windows: DataFrame, hashes: DataFrame, n_chunks: int
) -> DataFrame:
    """Keep windows whose hash is in ``hashes``, broadcasting one chunk at a time to cap memory."""

    def broadcast_semi_join(chunk: DataFrame) -> DataFrame:
        return windows.join(F.broadcast(chunk), "hash", "left_semi")

    if n_chunks <= 1:
        return broadcast_semi_join(hashes)
    chunk_id = F.pmod("hash", F.lit(n_chunks))
    return union_all(
        checkpoint_to_parquet(broadcast_semi_join(hashes.where(chunk_id == i)))
        for i in range(n_chunks)
    )


def _words() -> Column:
    return find_all(ascii_lower(text_or_empty()), _WORD_PATTERN).alias("words")


def _windows(rows: DataFrame, width: int) -> DataFrame:
    """Explode ``words`` into ``n``-grams, each with its offset ``at``, ``hash`` and ``wording``."""
    start, n = F.col("at"), F.col("n")
    last_start = F.size("words") - n
    starts = F.when((n > 0) & (last_start >= 0), F.sequence(F.lit(0), last_start))
    word_cols = [
        F.when(n > offset, F.get("words", start + offset)) for offset in range(width)
    ]
    window_text = F.concat_ws(" ", F.slice("words", start + 1, n))
    exploded = rows.withColumn("at", F.explode(starts))
    return exploded.withColumns(
        {"hash": F.xxhash64(*word_cols), "wording": window_text}
    ).drop("words")
