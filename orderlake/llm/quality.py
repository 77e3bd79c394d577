"""Quality rules whose thresholds adapt to each language and source.

Long words are normal in German, as are symbols on a programming site, so no fixed cutoff suits
all data. Each cohort (a language and source pair) gets its own bounds for every signal: the
quartiles, extended by a multiple of the interquartile range (IQR). Unlike a percentile cutoff,
this rejects nothing in a cohort that has no outliers.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.corpus import (
    ROW_KEY,
    join_by_row_key,
    row_key,
    checkpoint_to_parquet,
    text_or_empty,
)
from orderlake.llm.expressions import (
    slice_by_span,
    find_all,
    let,
    merge_spans,
    span,
    total_length,
)
from orderlake.llm.sketches import build_sketches, merge_sketches, read_quantiles
from orderlake.operators.joins import lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Added to every denominator, so that one line out of three scores lower than a third of a long text.
_SMOOTHING = 5


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two text metrics. High outliers are flagged, and low ones too if ``two_sided``.

    ``least_spread`` is a floor on the IQR for when the quartiles are nearly equal, so that a
    single symbol in an otherwise symbol-free cohort is not an outlier.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return F.col(self.count) / (F.col(self.per) + _SMOOTHING)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 1.0, two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.03),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.13),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.13),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.08),
    QualitySignal("non_letters", "n_non_letters", "word_chars", 0.08),
)


def evaluate_quality(
    docs: DataFrame, tolerance: float = 3.0, least_docs: int = 200
) -> DataFrame:
    """Compute each document's metrics and check them against its cohort's thresholds.

    Returns one row per input row, with ``doc_id``, ``lang``, ``source``, the counts from
    ``text_metrics``, and:

    - ``base_failed``: the text has under 50 words, or over half of them are repeated. Null and
      empty texts fail. These documents are excluded when computing thresholds.
    - ``outliers``: the signals that fall outside the cohort's bounds.
    - ``kept``: the document passed the base rules and has no outliers.

    Null is treated as its own language or source, and duplicate rows are each counted. Bounds
    are inclusive. Other columns are ignored.
    """
    return _apply_quality_checks(docs, tolerance, least_docs).drop(ROW_KEY)


def filter_quality(
    docs: DataFrame, tolerance: float = 3.0, least_docs: int = 200
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged and with duplicates preserved."""
    evaluated = _apply_quality_checks(docs, tolerance, least_docs)
    rejected = evaluated.where(~F.col("kept")).select(ROW_KEY, "kept").distinct()
    return (
        join_by_row_key(docs, rejected, "lang", "source")
        .where(F.isnull("kept"))
        .select("doc.*")
    )


def text_metrics(text: Column) -> Column:
    """Return a struct of counts for a text, with words delimited by ASCII whitespace.

    ``word_chars`` counts the characters in words; ``n_capitals``, ``n_non_letters`` and
    ``n_symbols`` (any of ``#*$%&|<>``) count subsets of them. ``n_lines`` counts non-blank lines,
    and ``n_dup_lines`` those that duplicate an earlier one. ``n_repeat_words`` counts the words
    covered by a trigram that occurs more than once.
    """

    def compute_metrics(parts: Column) -> Column:
        def count_chars_excluding(pattern: str) -> Column:
            return F.length(F.regexp_replace(parts["marks"], pattern, ""))

        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.aggregate(
                words, F.lit(0), lambda acc, word: acc + F.length(word)
            ),
            "n_symbols": count_chars_excluding(r"[^#*$%&|<>]+"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": count_chars_excluding(r"\P{Lu}+"),
            "n_non_letters": count_chars_excluding(r"[\p{L}\p{M}]+"),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    parts = F.struct(
        find_all(text, WORD_PATTERN).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_replace(text, r"[\p{Ll}\s]+", "").alias("marks"),
    )
    return let(parts, compute_metrics)


def cohort_thresholds(
    metrics: DataFrame, tolerance: float, least_docs: int
) -> DataFrame:
    """Return ``ranges``, a map from signal to ``low`` and ``high`` bounds, for each ``cohort``.

    A cohort with fewer than ``least_docs`` documents falls back to the bounds of its language,
    then to those of the whole corpus. These are computed by merging sketches, without another scan.
    """
    values = _per_signal(
        lambda signal: [F.when(~F.col("base_failed"), signal.value).alias("x")]
    )
    observations = metrics.select("cohort", F.inline(values))
    sketches = build_sketches(observations, ["cohort", "signal"], "x")
    level_sketches = checkpoint_to_parquet(sketches).withColumn(
        "pool", F.explode(_cohort_levels(F.col("cohort")))
    )
    keys = ["pool", "signal"]
    quartiles = read_quantiles(
        merge_sketches(level_sketches, keys), keys, {"q1": 0.25, "q3": 0.75}
    )

    margin = tolerance * F.greatest(
        F.col("q3") - F.col("q1"), _signal_setting(lambda s: s.least_spread)
    )
    bounds = F.struct(
        F.when(_signal_setting(lambda s: s.two_sided), F.col("q1") - margin)
        .otherwise(0)
        .alias("low"),
        (F.col("q3") + margin).alias("high"),
    )
    level_bounds = (
        quartiles.where((F.col("n") >= least_docs) | (F.col("pool.detail") == 0))
        .groupBy("pool")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("signal", bounds))).alias(
                "ranges"
            )
        )
    )
    candidates = lookup(
        level_sketches.select("cohort", "pool").distinct(),
        level_bounds,
        "pool",
        "inner",
    )
    return candidates.groupBy("cohort").agg(
        F.max_by("ranges", "pool.detail").alias("ranges")
    )


def _apply_quality_checks(
    docs: DataFrame, tolerance: float, least_docs: int
) -> DataFrame:
    too_short = F.col("n_words") < MIN_WORDS
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    metrics = checkpoint_to_parquet(
        docs.select(
            row_key("lang", "source"),
            F.struct("lang", "source").alias("cohort"),
            F.inline(F.array(text_metrics(text_or_empty()))),
        ).withColumn("base_failed", too_short | too_repetitive)
    )

    def check_bounds(signal: QualitySignal) -> list[Column]:
        bounds = F.col("ranges")[signal.name]
        return [signal.value.between(bounds["low"], bounds["high"]).alias("within")]

    thresholds = checkpoint_to_parquet(
        cohort_thresholds(metrics, tolerance, least_docs)
    )
    return (
        lookup(metrics, thresholds, "cohort")
        .withColumn(
            "outliers",
            F.filter(_per_signal(check_bounds), lambda check: ~check["within"])[
                "signal"
            ],
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
        .select(f"{ROW_KEY}.doc_id", "cohort.*", "*")
        .drop("cohort", "ranges")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting within the row makes equal trigrams adjacent without a shuffle. Integers sort much
    faster than structs, so a trigram's sort key is its hash rounded down to a multiple of the
    word count, plus its position.
    """
    n_words = F.size(words)

    def make_sort_key(word: Column, index: Column) -> Column:
        hashed = F.shiftrightunsigned(
            F.xxhash64(word, words[index + 1], words[index + 2]), 2
        )
        return hashed - hashed % n_words + index

    def key_to_span(key: Column) -> Column:
        start = (key % n_words).cast("int")
        return span(start, start + 3)

    def find_repeated_spans(keys: Column) -> Column:
        def is_same_trigram(lower: Column, higher: Column) -> Column:
            same_words = slice_by_span(words, key_to_span(lower)) == slice_by_span(
                words, key_to_span(higher)
            )
            return (higher - lower < n_words) & same_words

        def has_duplicate(key: Column, index: Column) -> Column:
            return is_same_trigram(F.get(keys, index - 1), key) | is_same_trigram(
                key, F.get(keys, index + 1)
            )

        return F.transform(F.filter(keys, has_duplicate), key_to_span)

    first_words = F.slice(words, 1, F.greatest(n_words - 2, F.lit(0)))
    return total_length(
        merge_spans(
            let(
                F.sort_array(F.transform(first_words, make_sort_key)),
                find_repeated_spans,
            )
        )
    )


def _cohort_levels(cohort: Column) -> Column:
    """Return the cohort's rollup levels by increasing ``detail``: corpus, language, cohort."""

    def build_level(depth: int) -> Column:
        fields = enumerate(("lang", "source"))
        group_cols = [
            F.when(F.lit(index < depth), cohort[name]).alias(name)
            for index, name in fields
        ]
        return F.struct(F.lit(depth).alias("detail"), *group_cols)

    return F.array(*map(build_level, range(3)))


def _per_signal(get_fields: Callable[[QualitySignal], list[Column]]) -> Column:
    return F.array(
        *[F.struct(F.lit(s.name).alias("signal"), *get_fields(s)) for s in SIGNALS]
    )


def _signal_setting(get_setting: Callable[[QualitySignal], float | bool]) -> Column:
    return reduce(
        lambda cases, s: cases.when(F.col("signal") == s.name, get_setting(s)),
        SIGNALS,
        F,
    )
