"""Suffix array construction for a block of bytes, using two-stage sorting.

Follows Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays" (1999).
Only S-type suffixes (those smaller than their successor, about half) are sorted by comparing
bytes. The order of the remaining L-type suffixes is induced in one scan over first-byte buckets.

Suffixes are ordered by their first ``depth`` bytes, zero-padded past the end of the block.
"""

import numpy as np

from orderlake.llm.ragged import run_start_mask

_WORD_BYTES = 8
_BYTE_BOUNDS = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, in lexicographic order."""
    if len(data) == 0:
        return np.zeros(0, np.int64)
    is_s_type = _s_type_mask(data)
    return _induced_sort(
        data, is_s_type, _sort_directly(data, np.flatnonzero(is_s_type), depth)
    )


def lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's common prefix length with the previous entry, capped at ``depth``."""
    words = _words(data, depth)
    lcp = np.zeros(len(suffixes), np.int64)
    active_idx = np.arange(1, len(suffixes))
    previous, current = suffixes[:-1], suffixes[1:]
    for offset in range(0, depth, _WORD_BYTES):
        diff_bits = words[offset:][previous] ^ words[offset:][current]
        lcp[active_idx] = (
            offset + _WORD_BYTES - np.searchsorted(_BYTE_BOUNDS, diff_bits, "right")
        )
        equal_idx = np.flatnonzero(diff_bits == 0)
        active_idx = active_idx[equal_idx]
        previous = previous[equal_idx]
        current = current[equal_idx]
    return np.minimum(lcp, depth)


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Mark S-type suffixes, whose first byte is smaller than the next byte that differs from it."""
    run_starts = np.flatnonzero(run_start_mask(data))
    is_s_type_run = np.append(data[run_starts[:-1]] < data[run_starts[1:]], False)
    return np.repeat(is_s_type_run, np.diff(run_starts, append=len(data)))


def _sort_directly(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes a few bytes at a time, refining only the remaining ties on each pass.

    A sort key packs the tie group ID into its high bytes and the next suffix bytes into the rest.
    """
    words = _words(data, depth)
    tied_idx = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.uint64)
    offset = 0
    while len(tied_idx) and offset < depth:
        group_bits = -(-int(group_ids[-1]).bit_length() // 8) * 8
        starts = suffixes[tied_idx]
        keys = (group_ids << (64 - group_bits)) | (words[offset:][starts] >> group_bits)
        # After the first pass the keys are nearly sorted, which a merge sort exploits.
        order = np.argsort(keys, kind="stable" if offset else None)
        suffixes[tied_idx] = starts[order]
        is_run_start = run_start_mask(keys[order])
        still_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied_idx = tied_idx[still_tied]
        group_ids = np.cumsum(is_run_start[still_tied], dtype=np.uint64)
        offset += _WORD_BYTES - group_bits // 8
    return suffixes


def _induced_sort(
    data: np.ndarray, is_s_type: np.ndarray, s_suffixes: np.ndarray
) -> np.ndarray:
    """Induce the full suffix array from the sorted S-type suffixes.

    Buckets are filled in ascending order, L-type suffixes first. An L-type suffix sorts after its
    successor, so the scan visits successors in the order their predecessors belong in a bucket.
    """
    # Bucket of the L-type suffix that starts one byte earlier, or -1 if there is none.
    predecessor_bucket = np.append(
        np.int16(-1), np.where(is_s_type, np.int16(-1), data)[:-1]
    )
    bounds = np.searchsorted(data[s_suffixes], np.arange(257))
    pending: list[list[np.ndarray]] = [[] for _ in range(256)]
    pending[data[-1]].append(np.array([len(data) - 1]))
    buckets = []
    for byte in np.flatnonzero(np.bincount(data)):
        l_type_parts = []
        induced = np.concatenate([s_suffixes[:0], *pending[byte]])
        while len(induced):
            l_type_parts.append(induced)
            induced = induced[predecessor_bucket[induced] == byte] - 1
        bucket = np.concatenate(
            [*l_type_parts, s_suffixes[bounds[byte] : bounds[byte + 1]]]
        )
        buckets.append(bucket)

        sources = bucket[predecessor_bucket[bucket] > byte]
        sources = sources[np.argsort(data[sources - 1], kind="stable")]
        run_starts = np.flatnonzero(run_start_mask(predecessor_bucket[sources]))
        for target, successors in zip(
            predecessor_bucket[sources[run_starts]], np.split(sources, run_starts[1:])
        ):
            pending[target].append(successors - 1)
    return np.concatenate(buckets)


def _words(data: np.ndarray, depth: int) -> np.ndarray:
    """Read the eight bytes at each offset as a big-endian uint64, which preserves sort order."""
    padded = np.concatenate([data, np.zeros(depth + _WORD_BYTES, np.uint8)])
    return np.ndarray(len(data) + depth, ">u8", padded, strides=1).astype(np.uint64)
