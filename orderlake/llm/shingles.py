"""Word shingle sets, MinHash signatures and exact intersection sizes for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from orderlake.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    splitmix64,
)

SIGNATURE_LENGTH = 128

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MINHASH_MULTIPLIERS = (
    splitmix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(np.uint32)
    | 1
)
_MAX_MATRIX_CELLS = 1 << 22
# Shingles in at most this many sets are counted pairwise; the rest use matrix multiplication.
_RARE_SHINGLE_THRESHOLD = 8


def shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_size``
    words yields one shingle, and a text without words yields none.
    """
    words = _hash_words(texts)
    counts = np.where(
        words.lengths > 0, np.maximum(words.lengths - shingle_size + 1, 1), 0
    )
    # Zero-pad each text so that short texts still fill one shingle.
    starts = words.offsets[:-1] + shingle_size * np.arange(len(words))
    padded = np.zeros(len(words.values) + shingle_size * (len(words) + 1), np.uint64)
    padded[ranges(starts, words.lengths).values] = words.values
    hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        hashes = hashes * _HASH_MULTIPLIER + padded[offset : offset - shingle_size]

    shingles = Ragged.of_lengths(
        splitmix64(hashes[ranges(starts, counts).values]), counts
    )
    for text_shingles in np.split(shingles.values, shingles.offsets[1:-1]):
        text_shingles.sort()
    return shingles.where(
        run_start_mask(shingles.values) | run_start_mask(shingles.owners)
    )


def minhash_signatures(sets: Ragged) -> np.ndarray:
    """Return a MinHash signature of 128 16-bit values per set. Empty sets get all zeros."""
    non_empty = sets.lengths > 0
    starts = sets.offsets[:-1][non_empty]
    low = sets.values.astype(np.uint32)
    high = (sets.values >> 32).astype(np.uint32)
    min_hashes = np.zeros((len(sets), SIGNATURE_LENGTH), np.uint64)
    for i, multiplier in enumerate(_MINHASH_MULTIPLIERS):
        min_hashes[non_empty, i] = np.minimum.reduceat(low * multiplier + high, starts)
    return splitmix64(min_hashes).astype("<u2")


def intersection_sizes(sets: Ragged) -> np.ndarray:
    """Return a matrix with the intersection size of sets ``i < j`` at ``[i, j]``."""
    order = np.argsort(sets.values, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(sets.values[order]))
    postings = Ragged(sets.owners[order], np.append(run_starts, len(order)))
    sizes = np.zeros((len(sets), len(sets)), np.int64)

    rare_postings = postings.take(
        np.flatnonzero(
            (postings.lengths > 1) & (postings.lengths <= _RARE_SHINGLE_THRESHOLD)
        )
    )
    shingle_idx = rare_postings.owners
    for lag in range(1, rare_postings.lengths.max(initial=0)):
        same_shingle = shingle_idx[lag:] == shingle_idx[:-lag]
        np.add.at(
            sizes,
            (
                rare_postings.values[:-lag][same_shingle],
                rare_postings.values[lag:][same_shingle],
            ),
            1,
        )

    common_idx = np.flatnonzero(postings.lengths > _RARE_SHINGLE_THRESHOLD)
    chunk_size = _MAX_MATRIX_CELLS // len(sets)
    for start in range(0, len(common_idx), chunk_size):
        chunk = postings.take(common_idx[start : start + chunk_size])
        incidence = np.zeros((len(sets), len(chunk)), np.float32)
        incidence[chunk.values, chunk.owners] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return np.triu(sizes, 1)


def _hash_words(texts: pa.Array) -> Ragged:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().cast(pa.binary())
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    is_word = pc.binary_length(words).to_numpy() > 0
    return Ragged(hashes[encoded.indices.to_numpy()], offsets).where(is_word)
