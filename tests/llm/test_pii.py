"""Tests for PII detection and redaction. All names, addresses, numbers and keys are fictitious."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm.pii import find_pii_candidates, redact, with_pii_spans
from orderlake.llm.queries import personal_data
from orderlake.llm.weak_labels import estimate_accuracies, fit_classifier
from tests.comparing import Result, assert_same_rows
from tests.llm.corpora import write_data_dir, make_documents_df, read_texts

CASES = {
    "😀 é a.b@example.org, 10.0.0.1": [
        ("email", "a.b@example.org"),
        ("ip", "10.0.0.1"),
    ],
    "Call +1 (202) 555-0143 now": [("phone", "+1 (202) 555-0143")],
    "pay with 4111 1111 1111 1111 or 4111111111111112": [
        ("card", "4111 1111 1111 1111")
    ],
    "write to jo [at] example [dot] com": [
        ("spelled_email", "jo [at] example [dot] com")
    ],
    "it is jo at example dot org": [("spelled_email", "jo at example dot org")],
    "try (202) 555-0143 or tel. 2025550199": [
        ("local_phone", "(202) 555-0143"),
        ("local_phone", "2025550199"),
    ],
    "SSN: 219-09-9999": [("national_id", "219-09-9999")],
    "to GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32": [
        ("iban", "GB82 WEST 1234 5698 7654 32")
    ],
    "from 2001:db8::8a2e:370:7334 at 12:30:45": [("ipv6", "2001:db8::8a2e:370:7334")],
    'api_key = "made0up1for2the3test"': [("secret", "made0up1for2the3test")],
    "born on 3 May 1980, hired 2004-05-06": [("birth_date", "3 May 1980")],
    "Dear Zork Blivet, meet Anna Quux at 12 Invented Street": [
        ("street_address", "12 Invented Street"),
        ("person", "Zork Blivet"),
        ("person", "Anna Quux"),
    ],
    "commit 0f3a9c1b2d4e5f60718293a4 fixes order 202-555-0143 on 300.1.1.1": [],
    "The Charles University is in Central Europe. token: xxxxxxxxxxxxxxx1": [],
    "": [],
    None: [],
}
# Long repetitive inputs that would cause a stack overflow or quadratic backtracking in naive regexes.
ADVERSARIAL_TEXTS = [
    "a" * 200_000 + " @",
    "1" * 200_000,
    "a@b" + ".c" * 100_000,
    "1-" * 100_000,
    "1." * 9000,
]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    ) % 10 == 0


def reference_pii_summary(text: str) -> tuple:
    def extract_digits(value: str) -> list[int]:
        return list(map(int, re.findall("[0-9]", value)))

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 15 < len(d := extract_digits(v)) < 20 and passes_luhn(d),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 8 <= len(extract_digits(v)) <= 15,
        ),
    }
    spans = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text)
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in rules.items()
    ]
    return (
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def found(spark):
    spans_df = with_pii_spans(make_documents_df(spark, enumerate(CASES)))
    rows = spans_df.withColumn(
        "redacted", redact(F.col("text"), F.col("pii_spans"), "*")
    ).collect()
    return {row.text: row for row in rows}


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_classifier_detects_only_expected_pii_spans(found, text):
    assert [
        (span.kind, text[span.start : span.end]) for span in found[text].pii_spans
    ] == CASES[text]


def test_redaction_replaces_only_detected_spans(found):
    for text, spans in CASES.items():
        expected = text
        for _, value in spans:
            expected = expected.replace(value, "*")
        assert found[text].redacted == expected


def test_base_spans_match_reference_regexes(spark, scattered, corpus_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"0123456789..--  @@+()_%a😀\n",
        "255",
        "256",
        "007",
        "1.1",
        "x.y",
        "4111111111111111",
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=400)) for _ in range(300)]
    texts = dict(
        enumerate([*fuzz_texts, *read_texts(corpus_dir).values(), "a@b.c_d@e.f+g@h.i"])
    )
    result_df = personal_data(spark, write_data_dir(tmp_path, texts.items())).drop(
        "spans"
    )
    assert_same_rows(
        result_df,
        [(doc_id, *reference_pii_summary(text)) for doc_id, text in texts.items()],
    )


def test_secrets_are_the_only_non_base_spans_in_supplied_corpus(spark, data_dirs):
    texts = read_texts(data_dirs["sf0.01"])
    for row in personal_data(spark, data_dirs["sf0.01"]).collect():
        non_base_spans = re.findall(
            r"\b(?!email|ip|card|phone)[a-z_]+:\d+:\d+", row.spans
        )
        secrets = re.finditer(r'(?i)(?<=token = ")[0-9a-f]{40}', texts[row.doc_id])
        assert non_base_spans == [
            f"secret:{secret.start()}:{secret.end()}" for secret in secrets
        ]


def test_scans_adversarial_texts_without_python_udfs(spark):
    result = Result.of(
        find_pii_candidates(
            make_documents_df(spark, enumerate(ADVERSARIAL_TEXTS))
        ).where("base")
    )
    assert set(result.column("kind")) == {"email", "ip"}
    assert "Python" not in result.plan


def test_recovers_accuracies_and_weights_from_unlabelled_votes():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.9, 0.75, 0.6, 0.85])
    labels = rng.choice([-1, 1], (100_000, 1))
    votes = labels * np.where(rng.random((len(labels), 4)) < accuracies, 1, -1)
    votes, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    estimated_accuracies, probabilities = estimate_accuracies(
        votes, counts, np.False_, np.full(4, 0.7)
    )
    assert estimated_accuracies == pytest.approx(accuracies, abs=0.01)
    weights = fit_classifier(votes.astype(float), counts, probabilities, np.zeros(4))
    assert weights == pytest.approx(np.log(accuracies / (1 - accuracies)), abs=0.1)
