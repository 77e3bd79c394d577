"""Queries that run each operator on the corpus in a data directory and summarize each document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.chosen_path import Forest
from orderlake.llm.corpus import read_benchmark, read_documents, text_or_empty
from orderlake.llm.decontamination import with_benchmark_hits
from orderlake.llm.expressions import total_length
from orderlake.llm.language import fit_language_model, with_language
from orderlake.llm.licenses import with_licenses
from orderlake.llm.mixing import mix_sources
from orderlake.llm.near_duplicates import with_duplicate_groups
from orderlake.llm.pieces import tokenizer_file
from orderlake.llm.pii import with_pii_spans
from orderlake.llm.pii_kinds import PII_KINDS
from orderlake.llm.quality import evaluate_quality
from orderlake.llm.repeats import with_repeats_removed
from orderlake.llm.token_counts import with_token_counts
from orderlake.llm.token_files import read_token_files, write_token_files
from orderlake.sources.folder import TemporaryFolder
from orderlake.sources.tables import table_path
from orderlake.sources.workspace import get_shared_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
CONTEXT_TOKENS = 1024


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes for its language and source."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = evaluate_quality(read_documents(spark, data_dir))
    return quality_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", _comma_separated("outliers")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, their restrictiveness and the matching sentences."""
    # Bypass ``read_documents``: this scan is too cheap to justify repartitioning a single file.
    licenses_df = with_licenses(spark.read.parquet(table_path(data_dir, "documents")))
    return licenses_df.select(
        "doc_id",
        _comma_separated("licenses"),
        "license_category",
        _comma_separated("license_sentences"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    tokenizer_path = tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir)
    counts_df = with_token_counts(read_documents(spark, data_dir), tokenizer_path)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", _n_bytes(), "n_tokens", over_limit)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% marked ``held_out`` from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(0))
    model = fit_language_model(docs.where(fold != 0))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def token_file_listing(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files in ID order, then read them back and list their documents."""
    return export_tokens(
        read_documents(spark, data_dir), ["doc_id"], folder, tokenizer_dir
    )


def export_tokens(
    docs: DataFrame,
    order_by: list[Column | str],
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum.

    If ``folder`` is omitted, the files are kept in the shared folder until the application ends.
    """
    spark = docs.sparkSession
    folder = (
        folder
        or TemporaryFolder(spark, get_shared_folder(spark), "orderlake-tokens").path
    )
    tokenizer_path = tokenizer_file(TRAINING_TOKENIZER, tokenizer_dir)
    write_token_files(docs, folder, tokenizer_path, END_OF_DOCUMENT_ID, order_by)
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to a shuffled corpus of the same size, weighting each source by sqrt(its size)."""
    return mix_sources(read_documents(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    hits_df = with_benchmark_hits(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return hits_df.select(
        "doc_id",
        "n_words",
        total_length(F.col("hit_spans")).alias("n_hit"),
        _count(F.col("item_ids"), "n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of its base spans."""

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_base_spans(kind_name: str) -> Column:
        return _count(
            F.filter(base_spans, lambda s: s["kind"] == kind_name), f"n_{kind_name}"
        )

    base_spans = F.filter("pii_spans", lambda s: s["base"])
    return with_pii_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        *[count_base_spans(kind.name) for kind in PII_KINDS if kind.base],
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("pii_spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with a shingle similarity of 0.85 or more."""
    grouped_df = with_duplicate_groups(
        read_documents(spark, data_dir), Forest(threshold=0.85)
    )
    return grouped_df.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals per document, keeping only the first occurrence of each 100-byte passage."""
    return with_repeats_removed(read_documents(spark, data_dir)).select(
        "doc_id",
        _n_bytes(),
        total_length(F.col("removed_spans")).alias("n_removed"),
        _count(F.col("removed_spans"), "n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _n_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("long").alias("n_bytes")


def _count(array: Column, output_col: str) -> Column:
    return F.size(array).cast("long").alias(output_col)


def _comma_separated(col_name: str) -> Column:
    return F.array_join(col_name, ",").alias(col_name)
