"""PII detection by weak supervision.

Patterns generate candidate spans (see ``pii_kinds``). Regex, gazetteer and context labelers vote
on each. Labeler accuracies are estimated from their agreement over the whole corpus, and the
resulting soft labels train the final classifier. Texts and candidates are processed entirely with
SQL functions; only the counts of vote patterns are collected to the driver.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.corpus import (
    ROW_KEY,
    join_by_row_key,
    row_key,
    checkpoint_to_parquet,
    unpack_doc,
    text_or_empty,
)
from orderlake.llm.expressions import (
    slice_by_span,
    find_all,
    let,
    merge_spans,
    array_or_empty,
    span,
)
from orderlake.llm.pii_kinds import PII_KINDS, NON_PERSON_WORDS, NON_PII_CUES, PiiKind
from orderlake.llm.weak_labels import estimate_accuracies, fit_classifier, log_odds

# The prior accuracy of each labeler.
LABELERS = {
    "check": 0.98,
    "form": 0.8,
    "placeholder": 0.98,
    "gazetteer": 0.8,
    "counter_gazetteer": 0.9,
    "cue": 0.85,
    "counter_cue": 0.9,
    "no_evidence": 0.9,
}
# Shape features that the classifier uses in addition to a candidate's kind and votes.
_SHAPE_PATTERNS = {"grouped": "[ ./-]", "mixed_case": r"\p{Ll}\p{Lu}", "long": "^.{24}"}
_CONTEXT_CHARS = 40


@dataclass(frozen=True)
class PiiModel:
    """The estimated accuracy of each labeler, and the classifier's weight for each feature."""

    accuracies: dict[str, float]
    weights: dict[str, float]

    @property
    def accepts(self) -> Column:
        return (
            sum(
                value * self.weights[name] for name, value in _feature_columns().items()
            )
            > 0
        )


def with_pii_spans(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Add ``pii_spans`` (``kind``, ``start``, ``end``, ``base``), ordered by kind and then start.

    Offsets are in code points. Base spans are always included; spans accepted by the classifier
    are added unless they overlap a base span. If ``model`` is omitted, one is fitted to these
    documents, counting duplicate rows once. A null or empty text has no spans.
    """
    candidates = checkpoint_to_parquet(find_pii_candidates(docs))
    model = model or fit_pii_model(candidates)
    accepted = candidates.where(F.col("base") | model.accepts)

    doc_window = Window.partitionBy(ROW_KEY)
    is_base = F.col("base")
    base_end = F.max(F.when(is_base, F.col("end"))).over(doc_window.orderBy("start"))
    base_start = F.min(F.when(is_base, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (base_end > F.col("start")) | (base_start < F.col("end")), F.lit(False)
    )
    sortable_span = F.struct(
        "kind_number", "start", F.struct("kind", "start", "end", "base").alias("span")
    )
    spans = (
        accepted.withColumn("overlaps", overlaps)
        .where(F.col("base") | ~F.col("overlaps"))
        .groupBy(ROW_KEY)
        .agg(F.sort_array(F.collect_list(sortable_span))["span"].alias("pii_spans"))
    )
    return unpack_doc(
        join_by_row_key(docs, spans).withColumn(
            "pii_spans", array_or_empty("pii_spans")
        )
    )


def redact(text: Column, spans: Column, replacement: str = "[REDACTED]") -> Column:
    """Merge ``spans`` and replace each resulting range with ``replacement``. Null text stays null."""

    def replace_spans(parts: Column) -> Column:
        characters = parts["characters"]
        merged_spans = parts["hidden"]
        starts = F.concat(F.array(F.lit(0)), merged_spans["end"])
        ends = F.concat(merged_spans["start"], F.array(F.size(characters)))
        segments = F.zip_with(
            starts,
            ends,
            lambda a, b: F.array_join(slice_by_span(characters, span(a, b)), ""),
        )
        return F.array_join(segments, replacement)

    parts = F.struct(
        F.split(text, "").alias("characters"), merge_spans(spans).alias("hidden")
    )
    return F.when(F.size(spans) > 0, let(parts, replace_spans)).otherwise(text)


def find_pii_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate span, with each labeler's vote: 1, -1, or 0 to abstain."""
    hints = list(dict.fromkeys(kind.hint for kind in PII_KINDS))

    def find_matches_for_hint(hint: str | None) -> Column:
        matches = F.concat(
            *[_find_matches(kind) for kind in PII_KINDS if kind.hint == hint]
        )
        return (
            array_or_empty(F.when(text_or_empty().rlike(hint), matches))
            if hint
            else matches
        )

    # A match's end offset is the running total of gap and match lengths for its kind.
    running_window = Window.partitionBy(ROW_KEY, "kind_number").orderBy("number")
    spans = (
        docs.select(row_key(), F.inline(F.concat(*map(find_matches_for_hint, hints))))
        .dropDuplicates([ROW_KEY, "kind_number", "number"])
        .withColumn(
            "end",
            F.sum(F.col("gap") + F.length("value")).over(running_window).cast("int"),
        )
        .withColumn("start", F.col("end") - F.length("value"))
        .withColumn(
            "kind", F.lit([kind.name for kind in PII_KINDS])[F.col("kind_number")]
        )
    )
    votes = _labeler_votes()
    shapes = {
        name: F.col("value").rlike(pattern).cast("int")
        for name, pattern in _SHAPE_PATTERNS.items()
    }
    is_base_kind = F.col("kind").isin([kind.name for kind in PII_KINDS if kind.base])
    return (
        spans.withColumns(votes | shapes)
        .withColumn("no_evidence", -(F.greatest(*votes) < 1).cast("int"))
        .withColumn("base", is_base_kind & (F.col("check") == 1))
        .select(
            ROW_KEY,
            "kind_number",
            "kind",
            "start",
            "end",
            "base",
            *LABELERS,
            *_SHAPE_PATTERNS,
        )
    )


def fit_pii_model(candidates: DataFrame) -> PiiModel:
    """Fit a model to all ``candidates``, collecting at most a few thousand feature patterns."""
    features = [value.alias(name) for name, value in _feature_columns().items()]
    patterns = sorted(candidates.groupBy(*features, "base").count().collect())
    matrix = np.array(patterns, float).reshape(-1, len(features) + 2)
    values = matrix[:, :-2]
    is_base = matrix[:, -2] > 0
    counts = matrix[:, -1]

    priors = np.array(list(LABELERS.values()))
    accuracies, soft_labels = estimate_accuracies(
        values[:, : len(priors)], counts, is_base, priors
    )
    initial_weights = np.pad(log_odds(accuracies), (0, len(features) - len(priors)))
    weights = fit_classifier(
        values[~is_base], counts[~is_base], soft_labels[~is_base], initial_weights
    )
    accuracy_by_labeler = dict(zip(LABELERS, accuracies.tolist()))
    return PiiModel(
        accuracy_by_labeler, dict(zip(_feature_columns(), weights.tolist()))
    )


def _find_matches(kind: PiiKind) -> Column:
    """Return each match with its index, and the length and last characters of the preceding gap."""

    def build_matches(values: Column) -> Column:
        def build_match(gap: Column, index: Column) -> Column:
            return F.struct(
                F.lit(PII_KINDS.index(kind)).alias("kind_number"),
                index.alias("number"),
                values[index].alias("value"),
                F.length(gap).alias("gap"),
                F.right(gap, F.lit(_CONTEXT_CHARS)).alias("before"),
            )

        gaps = F.slice(F.split(text_or_empty(), kind.pattern), 1, F.size(values))
        return array_or_empty(
            F.when(F.size(values) > 0, F.transform(gaps, build_match))
        )

    return let(find_all(text_or_empty(), kind.pattern), build_matches)


def _labeler_votes() -> dict[str, Column]:
    value = F.col("value")
    left_context = F.lower("before")

    def dispatch_by_kind(get_condition: Callable[[PiiKind], Column | None]) -> Column:
        conditions = {kind.name: get_condition(kind) for kind in PII_KINDS}
        cases = [
            F.when(F.col("kind") == name, cond)
            for name, cond in conditions.items()
            if cond is not None
        ]
        return F.coalesce(*cases)

    def is_preceded_by(pattern: str, max_words_between: int) -> Column:
        return left_context.rlike(
            rf"(?U)\b{pattern}\b(?:\W+\w+){{0,{max_words_between}}}\W*$"
        )

    def vote(condition: Column, if_true: int, if_false: int = 0) -> Column:
        return F.coalesce(
            if_false + (if_true - if_false) * condition.cast("int"), F.lit(0)
        )

    is_person = F.col("kind") == "person"
    return {
        "check": vote(
            dispatch_by_kind(lambda kind: kind.check and kind.check(value)), 1, -1
        ),
        "form": vote(
            dispatch_by_kind(lambda kind: kind.form and value.rlike(kind.form)), 1
        ),
        "placeholder": vote(
            value.rlike(r"(?i)(\w)(?:\W?\1){7}|changeme|placeholder|your_"), -1
        ),
        "gazetteer": vote(
            dispatch_by_kind(
                lambda kind: kind.gazetteer and value.rlike(kind.gazetteer)
            ),
            1,
        ),
        "counter_gazetteer": vote(
            is_person & value.rlike(rf"\b{NON_PERSON_WORDS}\b"), -1
        ),
        "cue": vote(
            dispatch_by_kind(lambda kind: kind.cue and is_preceded_by(kind.cue, 2)), 1
        ),
        "counter_cue": vote(~is_person & is_preceded_by(NON_PII_CUES, 1), -1),
    }


def _feature_columns() -> dict[str, Column]:
    kind_indicators = {
        f"is_{kind.name}": (F.col("kind") == kind.name).cast("int")
        for kind in PII_KINDS
    }
    return {
        name: F.col(name) for name in (*LABELERS, *_SHAPE_PATTERNS)
    } | kind_indicators
