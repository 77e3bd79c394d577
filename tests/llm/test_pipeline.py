from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from orderlake.llm.corpus import data_version, shuffle_settings
from orderlake.llm.token_files import read_token_files
from orderlake.sources.folder import Folder
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_benchmark_table,
    write_data_dir,
    generate_text,
)

BENCHMARK_ITEM = generate_text(-1, 30)
CLEAN_DOCS = [
    (n, generate_text(n), "en", "large" if n % 10 else None) for n in range(10, 310)
]
CLEAN_DOCS += [(None, generate_text(5)), (6, generate_text(6, 30_000))]
LOW_QUALITY_DOCS = list(
    enumerate([*EDGE_CASE_TEXTS, generate_text(7).replace(" ", "### ")], 1000)
)
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (2000, generate_text(11)),
    (2001, generate_text(12) + " one more"),
]
CONTAMINATED_DOCS = [
    (3000, generate_text(8) + BENCHMARK_ITEM.replace(" ", ", ", 3) + generate_text(9))
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rows = CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    return write_data_dir(
        tmp_path_factory.mktemp("planted"), rows, [(1, BENCHMARK_ITEM)]
    )


@pytest.fixture(scope="module")
def outputs(spark, data_dir, tmp_path_factory):
    """Return the output rows of each stage in file order, keyed by stage name."""
    output_dir = tmp_path_factory.mktemp("stages")
    rows_by_stage = {}
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.selectExpr(
        "*", *[f"'own' AS {name}" for name in ("copy", "kept", "row", "doc")]
    )
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, data_dir)
        assert result.dtypes == docs.dtypes or name == "token_output"
        result.write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        files = sorted((output_dir / name).glob("*.parquet"))
        rows_by_stage[name] = [
            row for file in files for row in pq.read_table(file).to_pylist()
        ]
    return rows_by_stage


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("quality_rules", CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS),
        ("near_duplicates", CLEAN_DOCS + CONTAMINATED_DOCS),
        ("decontamination", CLEAN_DOCS),
    ],
)
def test_each_filter_removes_only_its_target_documents(outputs, stage, kept):
    actual = Counter((row["doc_id"], row["text"]) for row in outputs[stage])
    assert actual == Counter(row[:2] for row in kept)


def test_source_mixing_upsamples_small_source_and_preserves_extra_columns(outputs):
    mixed = outputs["source_mixing"]
    assert sum(row["source"] is None for row in mixed) > 0.15 * len(mixed)
    assert {row["copy"] for row in mixed} == {"own"}


def test_token_output_preserves_source_mixing_order(outputs):
    tokens = sorted(outputs["token_output"], key=lambda row: row["start"])
    assert [row["doc_id"] for row in tokens] == [
        row["doc_id"] for row in outputs["source_mixing"]
    ]
    end_offsets = [row["start"] + row["n_tokens"] for row in tokens]
    assert [row["start"] for row in tokens] == [0, *end_offsets[:-1]]


def test_result_is_unchanged_after_shuffle_output_loss(
    spark, data_dir, outputs, losing_shuffles
):
    expected = [tuple(row.values()) for row in outputs["token_output"]]
    assert_same_rows(corpus_pipeline.run(spark, data_dir), expected)


def test_rerun_after_failure_reuses_completed_stages(
    spark, data_dir, outputs, tmp_path, monkeypatch
):
    def fail_on_write(docs, *_):
        return docs.where("assert_true(doc_id < 100, 'made-up outage') IS NULL")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(corpus_pipeline, "drop_contaminated", fail_on_write)
        corpus_pipeline.run(spark, data_dir, work_folder=str(tmp_path))
    for completed_stage in ("filter_quality", "drop_near_duplicates"):
        monkeypatch.setattr(corpus_pipeline, completed_stage, fail_on_write)
    resumed_df = corpus_pipeline.run(spark, data_dir, work_folder=str(tmp_path))
    assert_same_rows(
        resumed_df, [tuple(row.values()) for row in outputs["token_output"]]
    )


def test_stage_outputs_are_not_reused_when_input_changes(spark, tmp_path, monkeypatch):
    def passthrough(spark, docs, sf_dir, folder=None):
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", passthrough), ("last", passthrough)]
    )
    for rows in (CLEAN_DOCS[:2], CLEAN_DOCS[2:5]):
        data_dir = write_data_dir(tmp_path, rows)
        assert_same_rows(
            corpus_pipeline.run(spark, data_dir, None, f"{tmp_path}/work"), rows
        )


def test_data_version_changes_when_benchmark_changes(spark, tmp_path):
    old_version = data_version(spark, write_data_dir(tmp_path, CLEAN_DOCS[:2]))
    pq.write_table(
        make_benchmark_table([(1, BENCHMARK_ITEM)]), tmp_path / "benchmark.parquet"
    )
    assert data_version(spark, str(tmp_path)) != old_version


@pytest.mark.parametrize(
    "n_bytes, n_partitions", [(0, 8), (2**40, 8192), (2**50, 2**18)]
)
def test_partitions_scale_with_corpus_size(
    spark, data_dir, monkeypatch, n_bytes, n_partitions
):
    monkeypatch.setattr(Folder, "size", lambda _: n_bytes)
    assert shuffle_settings(spark, data_dir) == {
        "spark.sql.shuffle.partitions": str(n_partitions)
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    corpus_pipeline.main([write_data_dir(tmp_path, []), str(tmp_path / "tokens")])
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
