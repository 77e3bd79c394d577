"""Vectorized byte-level BPE token counting.

The words of a batch are concatenated into one symbol array. In each iteration, every word merges
all occurrences of its own lowest-ranked pair, and words with no mergeable pair leave the active
set. The symbols that remain after all merges are the tokens.
"""

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm.corpus import text_or_empty
from orderlake.llm.pieces import CHUNK_BYTES, SharedTokenizer
from orderlake.llm.ragged import Ragged, lengths_to_offsets, run_start_mask
from orderlake.llm.tasks import Columns, make_text_udf

_NO_MERGE = np.iinfo(np.int32).max


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, counted with a byte-level BPE file from the ``tokenizers`` library.

    No tokens are added or truncated, and a special token in the text counts as one. Null and empty
    texts have 0 tokens. Invalid UTF-8 bytes are treated as the replacement character.
    """
    tokenizer = SharedTokenizer.read(docs.sparkSession, tokenizer_path)
    _require_plain_byte_bpe(json.loads(tokenizer.definition.value))

    def count_tokens(texts: pa.Array) -> Columns:
        return {"n_tokens": tokenizer.table(ArrayBpe).token_counts(texts)}

    count_udf = make_text_udf(
        docs.sparkSession, count_tokens, "n_tokens long", CHUNK_BYTES
    )
    return docs.withColumn(
        "n_tokens", count_udf(F.make_valid_utf8(text_or_empty()))["n_tokens"]
    )


class ArrayBpe:
    """Encodes text pieces as token IDs, using ``tokenizers`` only for pre-tokenization."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        vocabulary = config["model"]["vocab"]
        self._pre_tokenizer = Tokenizer.from_str(tokenizer_json).pre_tokenizer
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._around_specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # The byte-level alphabet has one character per byte. Extend it with one per special token.
        alphabet = {
            ord(token): token_id
            for token, token_id in vocabulary.items()
            if len(token) == 1
        }
        specials_by_code = dict(enumerate(self._specials, max(alphabet) + 1))
        alphabet |= {
            code: self._specials[special] for code, special in specials_by_code.items()
        }
        self._letter_of_special = {
            special: chr(code) for code, special in specials_by_code.items()
        }
        self._symbol_of_letter = np.zeros(max(alphabet) + 1, np.int64)
        self._symbol_of_letter[list(alphabet)] = list(alphabet.values())

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        pairs = [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        order = np.argsort(pairs, kind="stable")
        self._pairs = np.append(
            np.array(pairs, np.int64)[order], np.iinfo(np.int64).max
        )
        self._rank_of_pair = np.append(order, _NO_MERGE)
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )

    def __call__(self, pieces: list[str]) -> Ragged:
        words_per_piece = [self._words(piece) for piece in pieces]
        words = [word for piece_words in words_per_piece for word in piece_words]
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, words), np.int64)
        tokens = self.merge(
            Ragged.of_lengths(self._symbol_of_letter[code_points], lengths)
        )
        piece_offsets = lengths_to_offsets(
            np.fromiter(map(len, words_per_piece), np.int64)
        )
        return Ragged(tokens.values, tokens.offsets[piece_offsets])

    def merge(self, words: Ragged) -> Ragged:
        """Apply all BPE merges. Each word must contain at least one symbol."""
        symbols = words.values.copy()
        word_ids = words.owners
        ranks = self._ranks(symbols, word_ids, np.arange(len(symbols)))
        final_symbols = [symbols[:0]]
        final_word_ids = [word_ids[:0]]
        while len(symbols):
            word_starts = np.flatnonzero(run_start_mask(word_ids))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(word_ids)),
            )
            is_active = min_ranks != _NO_MERGE
            final_symbols.append(symbols[~is_active])
            final_word_ids.append(word_ids[~is_active])

            left_idx = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[left_idx] = self._merged[ranks[left_idx]]
            is_active[left_idx + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[left_idx] = is_stale[left_idx - 1] = True
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            stale_idx = np.flatnonzero(is_stale[is_active])
            ranks[stale_idx] = self._ranks(symbols, word_ids, stale_idx)

        symbols = np.concatenate(final_symbols)
        word_ids = np.concatenate(final_word_ids)
        counts = np.bincount(word_ids, minlength=len(words))
        return Ragged.of_lengths(symbols[np.argsort(word_ids, kind="stable")], counts)

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, left_idx: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of each pair starting at ``left_idx``, or ``_NO_MERGE``."""
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        pairs = symbols[left_idx] << 32 | symbols[right_idx]
        pair_idx = np.searchsorted(self._pairs, pairs)
        can_merge = (
            (self._pairs[pair_idx] == pairs)
            & (word_ids[left_idx] == word_ids[right_idx])
            & (left_idx < right_idx)
        )
        return np.where(can_merge, self._rank_of_pair[pair_idx], _NO_MERGE)

    def _words(self, piece: str) -> list[str]:
        words = []
        for part in self._around_specials.split(piece):
            if part in self._specials:
                words.append(self._letter_of_special[part])
            else:
                words.extend(
                    word for word, _ in self._pre_tokenizer.pre_tokenize_str(part)
                )
        return words


def _drop_overlapping_pairs(left_idx: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, where a run of equal symbols overlaps them."""
    run_start = np.maximum.accumulate(
        np.where(run_start_mask(left_idx - np.arange(len(left_idx))), left_idx, 0)
    )
    return left_idx[(left_idx - run_start) % 2 == 0]


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
        or any(re.search(r"\s", t["content"]) for t in config["added_tokens"])
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be counted")
