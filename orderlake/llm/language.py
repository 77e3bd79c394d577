"""Document language identification with a byte-level convolutional network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.byte_cnn import WINDOW_BYTES, ByteCnn, byte_windows, train
from orderlake.llm.corpus import text_or_empty, with_struct_fields
from orderlake.llm.expressions import deterministic_uniform
from orderlake.llm.ragged import Ragged, run_start_mask
from orderlake.llm.tasks import Columns, make_text_udf

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_LETTER_PATTERN = r"\p{L}"
_MIN_DOCS_PER_LANGUAGE = 30
_EXCERPT_CHARS = 4 * WINDOW_BYTES


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``languages`` follows the network's class order and may be empty."""

    languages: tuple[str, ...]
    network: ByteCnn | None

    def predict(self, texts: pa.Array) -> Columns:
        """Predict each text's language from the length-weighted mean of window probabilities."""
        if self.network is None:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        windows, text_idx, window_lengths = byte_windows(_normalise_texts(texts))
        weighted_probs = self.network.probabilities(windows) * window_lengths[
            :, None
        ].astype(float)
        weighted_probs = np.add.reduceat(
            weighted_probs, np.flatnonzero(run_start_mask(text_idx))
        )
        score = weighted_probs.max(axis=1) / np.maximum(weighted_probs.sum(axis=1), 0.5)
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        top_lang = np.array(self.languages)[weighted_probs.argmax(axis=1)]
        return {
            "lang_pred": np.where(has_letter, top_lang, UNDETERMINED),
            "score": score * has_letter,
        }


def fit_language_model(
    labelled_docs: DataFrame, sample_docs: int = 20_000, steps: int = 600, seed: int = 0
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with no label or no letters.

    Training uses a stratified sample of at most ``sample_docs`` distinct texts, roughly balanced
    across languages where there is enough data, and a 512-character excerpt of each. Both are
    selected by hashing the text, so the model is independent of ids and partitioning.
    """
    valid_docs = labelled_docs.where(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN)
    )
    counts_df = valid_docs.groupBy("lang").agg(F.approx_count_distinct("text"))
    counts = counts_df.limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not counts:
        return LanguageModel((), None)

    count_by_lang = F.create_map(*[F.lit(value) for row in counts for value in row])
    n_offsets = F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(0)) + 1
    start = (deterministic_uniform("text", F.lit(seed)) * n_offsets).cast("int") + 1
    excerpts = valid_docs.select(
        (
            deterministic_uniform(F.lit(seed), "text") * count_by_lang[F.col("lang")]
        ).alias("turn"),
        "lang",
        F.make_valid_utf8(F.substring("text", start, _EXCERPT_CHARS)).alias("text"),
    )
    # Pre-filter to this many documents per language on average, to keep the final sort small.
    quota = max(sample_docs / len(counts), _MIN_DOCS_PER_LANGUAGE)
    candidates = excerpts.where(F.col("turn") < quota).distinct()
    sample = candidates.orderBy("turn", "lang").limit(sample_docs).toArrow()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    texts = _normalise_texts(sample["text"].combine_chunks())
    return LanguageModel(tuple(languages), train(texts, labels, steps, seed))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using the full text as the only input.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model is
    empty. Ties between languages are broken alphabetically.
    """
    predict_udf = make_text_udf(
        docs.sparkSession, model.predict, "lang_pred string, score double"
    )
    return with_struct_fields(docs, predict_udf(F.make_valid_utf8(text_or_empty())))


def _normalise_texts(texts: pa.Array) -> Ragged:
    return Ragged.of_binary(pc.utf8_lower(texts))
