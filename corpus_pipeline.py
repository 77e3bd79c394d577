"""Convert a raw corpus to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder, and all but the
last preserve the input columns. Each stage's output is checkpointed as Parquet before the next
stage reads it, so losing an executor only recomputes part of one stage. Empty input produces
empty output.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.corpus import (
    data_version,
    read_benchmark,
    read_documents,
    shuffle_settings,
)
from orderlake.llm.decontamination import drop_contaminated
from orderlake.llm.mixing import mix_sources
from orderlake.llm.near_duplicates import drop_near_duplicates
from orderlake.llm.quality import filter_quality
from orderlake.llm.queries import export_tokens
from orderlake.session import defaults
from orderlake.sources.folder import Folder, OwnedFolder, TemporaryFolder
from orderlake.sources.workspace import scratch_scope, get_shared_folder

log = logging.getLogger(__name__)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return filter_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates, keeping the smallest id. Null-id rows are kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or a whole shorter item."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample large sources, upsample small ones and shuffle. Copies keep their ``doc_id``."""
    packed_df = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    return mix_sources(packed_df).select("row.*")


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write every row as token ids, in input file order to preserve the shuffled order.

    Returns each row's id, position, length and checksum, read back from the token files.
    """
    file_order = [
        F.input_file_name(),
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]
    return export_tokens(docs, file_order, folder)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_target_weights),
    ("token_output", encode_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    token_folder: str | None = None,
    work_folder: str | None = None,
) -> DataFrame:
    """Run all stages on the documents in a data folder and return the last stage's output.

    Token files persist after the application exits only if ``token_folder`` is set, and
    intermediate results only if ``work_folder`` is set. A rerun with the same work folder skips
    completed stages, unless a documents or benchmark file has changed.
    Token files are always regenerated.
    """
    if work_folder:
        work_dir = Folder(spark, f"{work_folder}/{data_version(spark, sf_dir)}")
    else:
        work_dir = TemporaryFolder(spark, get_shared_folder(spark), "orderlake-stages")

    def run_stage(name: str, stage: Callable[..., DataFrame], docs: DataFrame) -> str:
        attempt_dir = OwnedFolder(spark, work_dir.path, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(attempt_dir.path)
        return attempt_dir.name

    *stages, (final_name, encode) = STAGES
    docs = read_documents(spark, sf_dir)
    with defaults(spark, shuffle_settings(spark, sf_dir)):
        for name, stage in stages:
            if not work_dir.exists(done_marker := f"{name}.done"):
                work_dir.write_new(done_marker, run_stage(name, stage, docs))
            docs = spark.read.parquet(work_dir / work_dir.read_text(done_marker))
            log.info("%s left %d rows", name, docs.count())
        return spark.read.parquet(
            work_dir / run_stage(final_name, partial(encode, folder=token_folder), docs)
        )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("token_folder", help="a new folder for the token files")
    parser.add_argument(
        "--work-folder", help="where to keep finished stages for a later run"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.data_dir, args.token_folder, args.work_folder)


if __name__ == "__main__":
    main()
