"""Licence detection by sentence matching.

The approach is that of German, Manabe and Inoue, "A Sentence-Matching Method for Automatic
License Identification of Source Code Files" (2010). Each sentence containing legal keywords is
normalised and mapped to the IDs of the known sentences it matches, and rules then match sequences
of IDs. Merely mentioning a licence is therefore not a match, and a licence text with an
unrecognised clause is reported as unknown rather than guessed. No shuffle is required.
"""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.corpus import text_or_empty, with_struct_fields
from orderlake.llm.expressions import let, array_or_empty
from orderlake.llm.license_rules import (
    CATEGORIES,
    NEGATION_PATTERN,
    LEGAL_WORDS,
    RULES,
    SENTENCES,
    UNKNOWN,
    Rule,
)

# A sentence ends at ".", "!" or "?" followed by whitespace, or at a line without words. Licence
# texts are hard-wrapped, so a single newline is not a boundary. Nor is the period in "v. 2.0".
_SENTENCE_END = r"[.!?\n](?:(?<=\n)[^\p{L}\p{N}\n]*+\n|(?<!\n|\s[vV]\.)\s)"
_BARE_COPYRIGHT = r"\bcopyright (?:c )?\d"


def with_licenses(docs: DataFrame) -> DataFrame:
    """Add ``license_sentences``, ``licenses`` and ``license_category`` to every document.

    ``license_sentences`` holds the sentence IDs in text order, and ``licenses`` the sorted,
    distinct licences detected. The category is that of the most restrictive licence. If none is
    detected, it is ``unknown`` for text with legal wording and ``none`` otherwise, including for
    null or empty text.
    """
    return with_struct_fields(docs, _scan(text_or_empty()))


def filter_licenses(docs: DataFrame, categories: Collection[str]) -> DataFrame:
    """Return the rows whose detected licence category is in ``categories``, unchanged."""
    return docs.where(_scan(text_or_empty())["license_category"].isin(list(categories)))


def _scan(text: Column) -> Column:
    def classify(sentence_ids: Column) -> Column:
        def build_result(rules: Column) -> Column:
            strictest = F.get(F.lit(list(CATEGORIES)), F.array_max(rules["strictness"]))
            fallback = F.when(F.size(sentence_ids) > 0, UNKNOWN).otherwise("none")
            return F.struct(
                sentence_ids.alias("license_sentences"),
                F.sort_array(F.array_distinct(rules["license"])).alias("licenses"),
                F.coalesce(strictest, fallback).alias("license_category"),
            )

        return let(_match_rules(sentence_ids), build_result)

    legal_sentences = let(F.lower(text), _extract_legal_sentences)
    return let(
        F.flatten(F.transform(legal_sentences, lambda s: _match_sentence_ids(s))),
        classify,
    )


def _extract_legal_sentences(text: Column) -> Column:
    """Return the normalised sentences that contain legal wording.

    A cheap keyword prefilter avoids splitting and normalising most texts.
    """
    keywords = sorted({max(phrase.split(), key=len) for phrase in LEGAL_WORDS})
    sentences = F.transform(
        F.split(text, _SENTENCE_END), lambda s: _normalise_sentence(s)
    )
    legal_sentences = F.filter(
        sentences, lambda sentence: sentence.rlike("|".join(LEGAL_WORDS))
    )
    return array_or_empty(
        F.when(
            F.exists(F.lit(keywords), lambda word: text.contains(word)), legal_sentences
        )
    )


def _normalise_sentence(sentence: Column) -> Column:
    cleaned = F.regexp_replace(
        sentence, r"[^\p{L}\p{N}](?<!\d\.(?=\d))[^\p{L}\p{N}]*+", " "
    )
    return F.replace(F.trim(cleaned), F.lit("licenc"), F.lit("licens"))


def _match_sentence_ids(sentence: Column) -> Column:
    """Return the IDs of the known sentences found in a legal sentence.

    Negated or unmatched sentences map to ``UNKNOWN``. A bare copyright notice yields no IDs,
    because it says nothing about the licence.
    """
    candidate_ids = [
        F.when(sentence.rlike(pattern), name) for name, pattern in SENTENCES.items()
    ]
    unknown = F.array(F.lit(UNKNOWN))

    def default_to_unknown(matched_ids: Column) -> Column:
        is_recognised = (F.size(matched_ids) > 0) | sentence.rlike(_BARE_COPYRIGHT)
        return F.when(is_recognised, matched_ids).otherwise(unknown)

    matched_ids = let(
        F.filter(F.array(*candidate_ids), lambda name: name.isNotNull()),
        default_to_unknown,
    )
    return F.when(sentence.rlike(NEGATION_PATTERN), unknown).otherwise(matched_ids)


def _match_rules(sentence_ids: Column) -> Column:
    def make_state(remaining: Column, matched: Column) -> Column:
        return F.struct(remaining.alias("left"), matched.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = F.regexp_replace(acc["left"], rule["pattern"], F.lit("|"))
        is_match = acc["left"].contains("<") & F.regexp_like(
            acc["left"], rule["pattern"]
        )
        matched = F.concat(acc["matched"], F.array(rule))
        return F.when(is_match, make_state(remaining, matched)).otherwise(acc)

    rules = F.array(*map(_rule_to_struct, RULES))
    sequence = F.array_join(
        F.transform(sentence_ids, lambda x: F.format_string("<%s>", x)), ""
    )
    sequence = F.regexp_replace(sequence, "(?:<reserved>)++", "<reserved>")
    return F.aggregate(rules, make_state(sequence, F.slice(rules, 1, 0)), apply_rule)[
        "matched"
    ]


def _rule_to_struct(rule: Rule) -> Column:
    def token_to_regex(token: str) -> str:
        names = "|".join(map(re.escape, token.rstrip("?*").split("|")))
        # A possessive quantifier needs no stack, however many sentences it matches.
        return f"(?:<(?:{names})>)" + {"?": "?", "*": "*+"}.get(token[-1], "")

    return F.struct(
        F.lit(rule.license).alias("license"),
        F.lit(CATEGORIES.index(rule.category)).alias("strictness"),
        F.lit("".join(map(token_to_regex, rule.sentences.split()))).alias("pattern"),
    )
