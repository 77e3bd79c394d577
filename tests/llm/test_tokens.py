import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from orderlake.llm import vbyte
from orderlake.llm.pieces import CachedPieceEncoder, tokenizer_file
from orderlake.llm.queries import (
    COUNTING_TOKENIZER,
    TRAINING_TOKENIZER,
    token_counts,
    token_file_listing,
)
from orderlake.llm.ragged import Ragged
from orderlake.llm.token_counts import ArrayBpe, with_token_counts
from orderlake.llm.token_files import (
    LibraryEncoder,
    read_token_files,
    write_token_files,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents_df, read_texts

FRAGMENTS = [*" \n\t\r\x00\x1f\x85\xa0   　́aAΣéà漢😀1.=", "'s", "the", "<|endoftext|>"]
EDGE_CASE_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
TEXTS = st.lists(st.text() | EDGE_CASE_TEXT, min_size=1)
FAST_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def make_reference_encoder(name: str):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def as_lists(sequences: Ragged) -> list[list[int]]:
    return [
        seq.tolist() for seq in np.split(sequences.values, sequences.offsets[1:])[:-1]
    ]


@pytest.mark.parametrize(
    "name, encoder",
    [
        (COUNTING_TOKENIZER, ArrayBpe),
        (COUNTING_TOKENIZER, LibraryEncoder),
        (TRAINING_TOKENIZER, LibraryEncoder),
    ],
)
def test_cached_encoder_matches_reference_tokenizer_under_eviction(name, encoder):
    cached_encoder = CachedPieceEncoder(
        encoder(Path(tokenizer_file(name)).read_text()), most_bytes=2000
    )
    encode = make_reference_encoder(name)

    @FAST_SETTINGS
    @given(TEXTS)
    def assert_ids_match(texts):
        assert as_lists(cached_encoder.token_ids(pa.array(texts))) == list(
            map(encode, texts)
        )

    assert_ids_match()


def test_token_counts_match_reference_tokenizer(spark, corpus_dir):
    encode = make_reference_encoder(COUNTING_TOKENIZER)
    counts = [
        (n, len(t.encode()), len(encode(t))) for n, t in read_texts(corpus_dir).items()
    ]
    assert_same_rows(
        token_counts(spark, corpus_dir), [(*row, row[2] > 1024) for row in counts]
    )


def test_token_counts_reject_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        with_token_counts(
            make_documents_df(spark, []), tokenizer_file(TRAINING_TOKENIZER)
        )


@FAST_SETTINGS
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1))))
def test_vbyte_encoding_round_trips(sequences):
    counts = np.array(list(map(len, sequences)), np.int64)
    values = Ragged.of_lengths(np.array(sum(sequences, []), np.uint32), counts)
    assert as_lists(vbyte.decode(*vbyte.encode(values), counts)) == sequences


def test_vbyte_encoding_matches_documented_layout():
    counts = np.array([5, 1])
    values = Ragged.of_lengths(
        np.array([255, 256, 2**16, 2**24, 513, 7], np.uint32), counts
    )
    control, data = vbyte.encode(values)
    assert as_lists(control) == [[0b11_10_01_00, 0b01], [0]]
    assert as_lists(data) == [[255, 0, 1, 0, 0, 1, 0, 0, 0, 1, 1, 2], [7]]
    with pytest.raises(ValueError, match="do not fit"):
        vbyte.decode(control, data.take(np.array([0])), counts)


def test_token_files_store_reference_ids_in_order(
    spark, scattered, corpus_dir, tmp_path
):
    encode = make_reference_encoder(TRAINING_TOKENIZER)
    expected = []
    offset = 0
    frequencies = Counter()
    for doc_id, text in sorted(read_texts(corpus_dir).items()):
        ids = [*encode(text), 1]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        offset += len(ids)
        frequencies.update(ids)
    assert_same_rows(token_file_listing(spark, corpus_dir, str(tmp_path)), expected)

    files = sorted((tmp_path / "shards").glob("*.parquet"))
    shards = pa.concat_tables(map(pq.read_table, files))
    assert len(files) > 1 and shards["doc_id"].to_pylist() == [
        row[0] for row in expected
    ]
    assert sum(map(len, shards["data"].to_pylist())) < 1.5 * offset
    ranks = pq.read_table(tmp_path / "ranks").sort_by("rank")
    assert ranks["token_id"].to_pylist() == sorted(
        frequencies, key=lambda t: (-frequencies[t], t)
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, "first"), (1, None), (2, "twice"), (2, "twice")]]
)
def test_edge_case_rows_are_written_once_and_overwrite_is_rejected(
    spark, tmp_path, rows
):
    docs = make_documents_df(spark, rows[::-1]).selectExpr(
        "*", "0 AS ids", "0 AS place", "0 AS shard"
    )
    write_args = (str(tmp_path), tokenizer_file(TRAINING_TOKENIZER), 70_000)
    write_token_files(docs, *write_args)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, *write_args)

    encode = make_reference_encoder(TRAINING_TOKENIZER)
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual] == [
        (doc_id, [*encode(text or ""), 70_000]) for doc_id, text in rows
    ]
