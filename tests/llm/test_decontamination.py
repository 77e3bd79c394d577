import pytest
from pyspark.sql import functions as F

from orderlake.llm import decontamination
from orderlake.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    with_benchmark_hits,
)
from orderlake.llm.queries import benchmark_overlap
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_benchmark_table,
    make_documents_df,
    generate_text,
    run_reference_sql,
)

BENCHMARK_ITEMS = [(1, "A b c d e"), (2, "b, c, d"), (2, "b c d"), (3, "É x")]
BENCHMARK_ITEMS += [(None, "zz"), (4, ""), (5, None)]
TEXTS = ["> Say: a-B\nc; then c d e!", "a b x c d", "É X é x", "zz zz top", None]


@pytest.fixture
def given(spark):
    return make_documents_df(spark, enumerate(TEXTS)), spark.createDataFrame(
        make_benchmark_table(BENCHMARK_ITEMS)
    )


def test_benchmark_overlap_matches_reference_sql(spark, scattered, corpus_dir):
    rows = benchmark_overlap(spark, corpus_dir).collect()
    assert_same_rows(rows, run_reference_sql(benchmark_overlap, corpus_dir))
    assert 2 < sum(row.contaminated for row in rows) < len(rows) / 4


@pytest.mark.parametrize("most_broadcast_bytes", [0, 1 << 20])
def test_hits_match_with_and_without_broadcast(given, scattered, most_broadcast_bytes):
    rows = (
        with_benchmark_hits(*given, 3, most_broadcast_bytes).orderBy("doc_id").collect()
    )
    assert [
        (row.n_words, list(map(tuple, row.hit_spans)), row.item_ids) for row in rows
    ] == [
        (8, [(1, 4), (5, 8)], [1]),
        (5, [], []),
        (4, [(0, 2)], [3]),
        (3, [(0, 2)], []),
        (0, [], []),
    ]


def test_sharded_benchmark_sends_only_hits_to_verification(
    spark, scattered, monkeypatch
):
    candidate_counts = []
    original_lookup = decontamination.lookup

    def lookup_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_lookup(candidates_df, *args)

    monkeypatch.setattr(decontamination, "lookup", lookup_spy)
    items = [(i, generate_text(1000 + i, 30)) for i in range(10)]
    rows = [(i, generate_text(i) + text) for i, text in items] + [
        (i, generate_text(i)) for i in range(10, 60)
    ]
    benchmark_df = spark.createDataFrame(make_benchmark_table(items))
    result_df = with_benchmark_hits(
        make_documents_df(spark, rows), benchmark_df, most_broadcast_bytes=5000
    )
    hits = {
        row.doc_id: (row.hit_spans, row.item_ids)
        for row in result_df.collect()
        if row.hit_spans
    }
    assert hits == {i: ([(120, 150)], [i]) for i, _ in items}
    assert candidate_counts == [21 * len(items)]


def test_hash_collisions_do_not_produce_hits(given, monkeypatch):
    original_windows = decontamination._windows
    expected = with_benchmark_hits(*given, 3).collect()
    monkeypatch.setattr(
        decontamination,
        "_windows",
        lambda *args: original_windows(*args).withColumn("hash", F.col("hash") % 2),
    )
    assert sorted(with_benchmark_hits(*given, 3).collect()) == sorted(expected)


def test_removes_contaminated_documents_or_spans(given):
    assert sorted(row.doc_id for row in drop_contaminated(*given, 3).collect()) == [
        1,
        4,
    ]
    cleaned_texts = [
        row.text
        for row in remove_contaminated_spans(*given, 3).orderBy("doc_id").collect()
    ]
    assert cleaned_texts == ["> Say: then ", "a b x c d", "é x", "top", None]


def test_empty_benchmark_drops_no_documents(given):
    docs_df, benchmark_df = given
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(TEXTS)
