"""Cached tokenisation that encodes each distinct piece of text once.

Tokenizers that pre-tokenise into words never merge across the boundary between a word and the
whitespace after it. Texts are split at these boundaries, and because most pieces in a corpus
repeat, their tokens come from a cache instead of from the tokenizer.
"""

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from orderlake.llm.ragged import Ragged
from orderlake.sources.folder import Folder

PieceEncoder = Callable[[list[str]], Ragged]

CHUNK_BYTES = 4 << 20
_MAX_CACHE_BYTES = 96 << 20
# Lookup table for the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])


class CachedPieceEncoder:
    """Encodes texts piece by piece, using a size-bounded cache of encoded pieces."""

    def __init__(self, encode: PieceEncoder, most_bytes: int = _MAX_CACHE_BYTES):
        self._encode = encode
        self._most_bytes = most_bytes
        self._pieces = pa.array([], pa.binary())
        self._tokens = Ragged(np.zeros(0, np.int32), np.zeros(1, np.int64))

    def token_ids(self, texts: pa.Array) -> Ragged:
        entries = self._entries(texts)
        tokens = self._tokens.take(entries.values)
        return Ragged(tokens.values, tokens.offsets[entries.offsets])

    def token_counts(self, texts: pa.Array) -> np.ndarray:
        entries = self._entries(texts)
        return Ragged(self._tokens.lengths[entries.values], entries.offsets).sums()

    def _entries(self, texts: pa.Array) -> Ragged:
        """Return the cache indices of each text's pieces, encoding and caching any misses."""
        self._make_room()
        pieces, offsets = split_into_pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        batch_indices = (
            pc.index_in(self._pieces, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
            self._add(dict_encoded.dictionary.take(misses))
        return Ragged(cache_indices[dict_encoded.indices.to_numpy()], offsets)

    def _add(self, pieces: pa.Array) -> None:
        cached = self._tokens
        new = self._encode(pieces.cast(pa.string()).to_numpy(False).tolist())
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._tokens = Ragged(
            np.concatenate([cached.values, new.values], dtype=np.int32),
            np.concatenate([cached.offsets, cached.offsets[-1] + new.offsets[1:]]),
        )

    def _make_room(self) -> None:
        """Evict the newer half of a full cache, since frequent pieces tend to be cached early."""
        values = self._tokens.values
        offsets = self._tokens.offsets
        if self._pieces.nbytes + values.nbytes + offsets.nbytes > self._most_bytes:
            half = len(self._pieces) // 2
            self._pieces = self._pieces[:half]
            self._tokens = Ragged(values[: offsets[half]], offsets[: half + 1])


# Each worker process keeps its most recently used encoder for reuse in the next task.
_encoder_cache: dict[tuple, CachedPieceEncoder] = {}


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer's JSON definition, broadcast so that executors need no access to the file."""

    definition: Broadcast
    sha256: str

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "SharedTokenizer":
        """Load and broadcast a tokenizer from a local path or any URI that Spark can read."""
        folder, _, name = (
            path if ":/" in path else Path(path).resolve().as_uri()
        ).rpartition("/")
        definition = Folder(spark, folder).read_text(name)
        digest = hashlib.sha256(definition.encode()).hexdigest()
        return cls(spark.sparkContext.broadcast(definition), digest)

    def table(
        self, encoder_factory: Callable[[str], PieceEncoder]
    ) -> CachedPieceEncoder:
        """Get or create this process's cached encoder, backed by ``encoder_factory(definition)``."""
        key = (self.sha256, encoder_factory)
        if key not in _encoder_cache:
            _encoder_cache.clear()
            _encoder_cache[key] = CachedPieceEncoder(
                encoder_factory(self.definition.value)
            )
        return _encoder_cache[key]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the pieces of all texts, and each text's offset into it.

    A new piece starts at each space or line feed that follows a non-whitespace character.
    """
    content = Ragged.of_binary(texts)
    data = content.values
    breaks = np.flatnonzero((data == 0x20) | (data == 0x0A))
    prev_byte = data[breaks - 1]
    prev2_byte = data[np.maximum(breaks - 2, 0)]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[
        breaks[(prev_byte > 0x20) & ~((prev_byte >= 0x80) & _MAY_BE_SPACE[prev2_byte])]
    ] = True
    is_start[content.offsets] = True
    bounds = np.flatnonzero(is_start)
    return Ragged(data, bounds).to_binary(), np.searchsorted(bounds, content.offsets)
