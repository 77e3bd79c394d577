"""Contract tests for all operators: nulls, duplicate rows, column name conflicts and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    with_benchmark_hits,
)
from orderlake.llm.language import fit_language_model, with_language
from orderlake.llm.licenses import filter_licenses, with_licenses
from orderlake.llm.mixing import mix_sources
from orderlake.llm.near_duplicates import drop_near_duplicates, with_duplicate_groups
from orderlake.llm.pieces import tokenizer_file
from orderlake.llm.pii import with_pii_spans
from orderlake.llm.quality import filter_quality
from orderlake.llm.queries import COUNTING_TOKENIZER
from orderlake.llm.repeats import with_repeats_removed
from orderlake.llm.token_counts import with_token_counts
from tests.llm.corpora import make_benchmark_table, make_documents_df, generate_text

ROWS = [
    (1, generate_text(1), "en", "web"),
    (1, generate_text(1), "en", "web"),
    (2, generate_text(2), None, None),
    (None, generate_text(3), "en", "web"),
    (3, None, "en", "web"),
    (4, "", "en", "web"),
    (None, None, None, None),
]
# Names that the operators use internally for intermediate columns.
CONFLICTING_COLUMNS = (
    "doc row_key _key_hash cohort ranges hash words at n rate identity first rank variant bytes "
    "start end kind value node root digest text_hash a.b"
).split()


def items(docs_df):
    return docs_df.sparkSession.createDataFrame(
        make_benchmark_table([(1, generate_text(99, 20)), (None, None)])
    )


ANNOTATORS = {
    "licenses": with_licenses,
    "n_tokens": lambda df: with_token_counts(df, tokenizer_file(COUNTING_TOKENIZER)),
    "lang_pred": lambda df: with_language(df, fit_language_model(df, steps=2)),
    "hit_spans": lambda df: with_benchmark_hits(df, items(df)),
    "pii_spans": with_pii_spans,
    "component_id": with_duplicate_groups,
    "kept_bytes": with_repeats_removed,
}
FILTERS = {
    "quality": (filter_quality, ROWS[:4]),
    "licenses": (lambda df: filter_licenses(df, ["none"]), ROWS),
    "contaminated": (lambda df: drop_contaminated(df, items(df)), ROWS),
    "contaminated spans": (lambda df: remove_contaminated_spans(df, items(df)), ROWS),
    "near duplicates": (drop_near_duplicates, ROWS[1:]),
}


@pytest.fixture
def odd(spark):
    return make_documents_df(spark, ROWS).withColumns(
        {name: F.lit("own") for name in CONFLICTING_COLUMNS}
    )


def expected_passthrough_rows(rows: list[tuple]) -> Counter:
    return Counter((*row, *["own"] * len(CONFLICTING_COLUMNS)) for row in rows)


@pytest.mark.parametrize("added", ANNOTATORS)
def test_annotator_preserves_input_rows_and_columns(odd, added):
    result_df = ANNOTATORS[added](odd.withColumn(added.upper(), F.lit("replaced")))
    rows = result_df.collect()
    assert Counter(
        tuple(row[name] for name in odd.columns) for row in rows
    ) == expected_passthrough_rows(ROWS)
    assert [name for name in result_df.columns if name.lower() == added] == [added]
    assert all(row[added] != "replaced" for row in rows)
    first, second = (row for row in rows if row.doc_id == 1)
    assert first == second


@pytest.mark.parametrize("name", FILTERS)
def test_filter_preserves_schema_and_retained_rows(odd, name):
    apply_filter, retained_rows = FILTERS[name]
    result_df = apply_filter(odd)
    assert result_df.dtypes == odd.dtypes
    assert Counter(map(tuple, result_df.collect())) == expected_passthrough_rows(
        retained_rows
    )


def test_mix_sources_copies_edge_case_rows_unchanged(spark, odd):
    rates_df = spark.createDataFrame(
        [("web", 30.0), (None, 30.0)], "source string, rate double"
    )
    mixed_df = mix_sources(odd.withColumn("copy", F.lit("replaced")), rates_df)
    assert mixed_df.columns == [*odd.columns, "copy", "position"]
    assert {tuple(row[:-2]) for row in mixed_df.collect()} == set(
        expected_passthrough_rows(ROWS)
    )


@pytest.mark.parametrize(
    "apply",
    [*ANNOTATORS.values(), *(apply for apply, _ in FILTERS.values()), mix_sources],
)
def test_empty_input_returns_empty_output(spark, apply):
    assert apply(make_documents_df(spark, [])).collect() == []
