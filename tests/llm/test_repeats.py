import hashlib
import random
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm.anchors import find_anchor_runs
from orderlake.llm.queries import repeated_passages
from orderlake.llm.ragged import Ragged
from orderlake.llm.repeats import with_repeats_removed
from orderlake.llm.suffix_array import lcp_array, suffix_array
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_texts,
)


def reference_remove_repeats(
    texts: dict[int, str], window: int
) -> dict[int, tuple[int, bytes]]:
    """Return the number of removed spans and the remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        content = text.encode()
        removed = np.zeros(len(content), bool)
        for offset in range(len(content) - window + 1):
            if content[offset : offset + window] in seen:
                removed[offset : offset + window] = True
            seen.add(content[offset : offset + window])
        n_spans = sum(is_removed for is_removed, _ in groupby(removed.tolist()))
        results[doc_id] = n_spans, np.frombuffer(content, np.uint8)[~removed].tobytes()
    return results


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from(b"\x00ab\xff"), max_size=60).map(bytes),
    st.integers(1, 4),
    st.integers(1, 250),
)
def test_suffix_array_is_sorted_and_lcp_array_is_correct(pattern, n_copies, depth):
    content = pattern * n_copies
    data = np.frombuffer(content, np.uint8)
    suffixes = suffix_array(data, depth)
    prefixes = [
        content[offset : offset + depth].ljust(depth, b"\x00") for offset in suffixes
    ]
    assert sorted(suffixes) == list(range(len(content))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert lcp_array(data, suffixes, depth).tolist() == expected_lcp


@pytest.mark.parametrize("anchor_bytes", [8, 13, 40])
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(anchor_bytes):
    texts = [
        (text or "").encode() for text in (*EDGE_CASE_TEXTS, generate_text(0, 2000) * 6)
    ]
    runs = find_anchor_runs(Ragged.of_binary(pa.array(texts)), 40, anchor_bytes)
    covered, anchor_by_window = [], {}
    for text_index, start, end, anchor in zip(
        runs.text, runs.start, runs.end, runs.anchor
    ):
        for offset in range(start, end):
            covered.append((text_index, offset))
            assert (
                anchor_by_window.setdefault(
                    texts[text_index][offset : offset + 40], anchor
                )
                == anchor
            )
    assert covered == [
        (n, offset) for n, text in enumerate(texts) for offset in range(len(text) - 39)
    ]


def test_removed_bytes_match_brute_force_reference(spark, corpus_dir):
    texts, expected = read_texts(corpus_dir), []
    for doc_id, (n_spans, remaining) in reference_remove_repeats(texts, 100).items():
        size = len(texts[doc_id].encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining),
                n_spans,
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert_same_rows(repeated_passages(spark, corpus_dir), expected)


def test_splitting_skewed_groups_does_not_change_result(spark, scattered):
    rng = random.Random(0)
    passage = generate_text(0, 12, "de")
    texts = {
        n: generate_text(n, 5, "ru")
        + passage[rng.randrange(30) :]
        + generate_text(-n, 5)
        + "ab" * (n % 400)
        for n in rng.sample(range(1, 1000), 200)
    }
    rows = with_repeats_removed(
        make_documents_df(spark, texts.items()), window=40, group_limit=3
    ).collect()
    actual = {row.doc_id: (len(row.removed_spans), row.kept_bytes) for row in rows}
    assert actual == reference_remove_repeats(texts, 40)


def test_duplicate_rows_count_as_one_document_and_null_ids_skip_matching(spark):
    text_a = generate_text(1)
    text_b = generate_text(2)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (None, text_a),
        (None, text_b),
        (3, text_b),
    ]
    rows += [(4, "x" + text_a[:99]), (5, "y" + text_a[:100])]
    result_df = with_repeats_removed(make_documents_df(spark, rows)).selectExpr(
        "doc_id", "string(kept_bytes)"
    )
    assert_same_rows(result_df, [*rows[:2], (2, ""), *rows[3:7], (5, "y")])
