import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    write_data_dir,
    generate_text,
)


@pytest.fixture(scope="session")
def corpus_dir(data_dirs, tmp_path_factory) -> str:
    """Copy the smallest supplied corpus and its benchmark, adding edge-case and very long texts."""
    source_dir = data_dirs["sf0.001"]
    rows = pq.read_table(
        f"{source_dir}/documents.parquet", columns=DOCUMENTS_SCHEMA.names
    ).to_pylist()
    items = pq.read_table(f"{source_dir}/benchmark.parquet").to_pylist()
    extra_texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:5], generate_text(0, 30_000)]
    return write_data_dir(
        tmp_path_factory.mktemp("corpus"),
        [
            *(tuple(row.values()) for row in rows),
            *((-i, text, None) for i, text in enumerate(extra_texts, 1)),
        ],
        [
            *(tuple(item.values()) for item in items),
            (100, "two THREE"),
            (101, None),
            (102, "?!"),
        ],
    )
