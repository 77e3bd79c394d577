import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from orderlake.llm.byte_cnn import FILTER_WIDTHS, ByteCnn, byte_windows
from orderlake.llm.language import fit_language_model, with_language
from orderlake.llm.queries import language_predictions
from orderlake.llm.ragged import Ragged
from tests.llm.corpora import (
    SYLLABLES,
    write_data_dir,
    make_documents_df,
    generate_text,
)

LABELLED = [
    (i, generate_text(i, 60, lang), lang) for i, lang in enumerate([*SYLLABLES] * 20)
]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_documents_df(spark, LABELLED), sample_docs=30, steps=60
    )


def test_predictions_are_accurate_on_held_out_documents(spark, data_dirs):
    docs = pq.read_table(f"{data_dirs['sf0.01']}/documents.parquet").to_pylist()
    labels = {doc["doc_id"]: doc["lang"] for doc in docs}
    rows = language_predictions(spark, data_dirs["sf0.01"]).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, text, "leak" if is_held_out(doc_id) else None)
        for doc_id, text, _ in LABELLED
    ]
    predictions_df = language_predictions(spark, write_data_dir(tmp_path, rows))
    assert {(row.lang_pred, row.score) for row in predictions_df.collect()} == {
        ("und", 0)
    }


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    texts = [
        generate_text(1, 300) + generate_text(2, 50_000, "de"),
        generate_text(3, 4, "ru").upper(),
        None,
        "",
        "12 ?! 😀",
    ]
    rows = (
        with_language(make_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in rows] == ["de", "ru", "und", "und", "und"]
    assert [row.score for row in rows[2:]] == [0, 0, 0]


def test_model_is_independent_of_doc_ids_and_row_order(spark, model):
    renumbered_rows = [
        (-doc_id, text, lang) for doc_id, text, lang in reversed(LABELLED)
    ]
    refit_model = fit_language_model(
        make_documents_df(spark, renumbered_rows), sample_docs=30, steps=60
    )
    assert refit_model.languages == model.languages == tuple(sorted(SYLLABLES))
    assert np.array_equal(refit_model.network.weights, model.network.weights)


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 252, 253])
def test_windows_cover_every_ngram_for_widest_filter(length):
    def extract_ngrams(content: bytes) -> set[bytes]:
        return {content[i : i + max(FILTER_WIDTHS)] for i in range(len(content))}

    text = np.arange(length, dtype=np.uint8)
    windows, _, valid_lengths = byte_windows(
        Ragged.of_lengths(text, np.array([length]))
    )
    window_ngrams = [
        extract_ngrams(window[:n].tobytes())
        for window, n in zip(windows, valid_lengths)
    ]
    assert extract_ngrams(text.tobytes()) <= set().union(*window_ngrams)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_network = ByteCnn.untrained(3, rng)
    *filters, weights, bias = (
        parameter.astype(float) for parameter in initial_network.parameters
    )
    network = ByteCnn(filters, weights, bias)
    windows = rng.integers(0, 256, (4, 128), np.uint8)
    labels = np.array([0, 1, 2, 0])

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(4), labels]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        max_index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        parameter.flat[max_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[max_index], rel=1e-3
        )
