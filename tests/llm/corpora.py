"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderlake.plans.plain_sql import read_query_sql

DOCUMENTS_SCHEMA = pa.schema(
    [("doc_id", "int64"), ("text", "string"), ("lang", "string"), ("source", "string")]
)
BENCHMARK_SCHEMA = pa.schema([("item_id", "int64"), ("text", "string")])

SYLLABLES = {
    "en": "th he in er an re on at en nd ti es or ing ly wh sh".split(),
    "de": "sch ein ung ich ge be ver ä ö ü ß tz pf keit heit".split(),
    "ru": "ст но то на ен ов ни ра во ко ал ли".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One two, THREE four",
    "12345 678 !!!",
    "İSTANBUL ΟΔΟΣ Straße É é é K",
    "no break spaces　 here\u0085 and  there\x1c \x00 nul",
    "😀 emoji 𝔘𝔫𝔦 漢字かな  twice  spaced \n\n\nit's they'll 'S",
    "line\nline\n\nline\r\n line\n#*$%&|<>",
    "a <|endoftext|>b  <|endoftext|> <|startoftext|>\n<|endoftext",
    "a" * 3000,
    "ab " * 700,
]


def generate_text(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate sentences of random pseudo-words with occasional line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    separator_weights = {" ": 30, ", ": 2, ". ": 2, ".\n": 1}
    return "".join(
        word + rng.choices(list(separator_weights), separator_weights.values())[0]
        for word in words
    )


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in padded_rows],
        DOCUMENTS_SCHEMA,
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_documents_table(rows)).repartition(3)


def make_benchmark_table(rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(BENCHMARK_SCHEMA.names, row)) for row in rows], BENCHMARK_SCHEMA
    )


def write_data_dir(
    folder: Path, doc_rows: Iterable[tuple], benchmark_rows: Iterable[tuple] = ()
) -> str:
    pq.write_table(make_documents_table(doc_rows), folder / "documents.parquet")
    pq.write_table(make_benchmark_table(benchmark_rows), folder / "benchmark.parquet")
    return str(folder)


def read_texts(data_dir: str) -> dict[int, str]:
    """Return document texts keyed by ``doc_id``, replacing nulls with empty strings."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def run_reference_sql(query, data_dir: str) -> list[tuple]:
    connection = duckdb.connect(config={"threads": 1})
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.execute(read_query_sql(query)).fetchall()
