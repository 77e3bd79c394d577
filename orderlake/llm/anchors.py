"""Bucket the byte windows of texts by minimizer, so that identical windows share a bucket.

The anchor of a window is its substring of length ``anchor_bytes`` with the smallest hash: the
minimizer of Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison"
(2004). It depends only on the window's bytes, and adjacent windows usually share it.
"""

from dataclasses import dataclass

import numpy as np

from orderlake.llm.ragged import Ragged, run_start_mask

_CHUNK_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class AnchorRuns:
    """Maximal runs of consecutive windows with the same anchor hash.

    A run covers the window start offsets ``[start, end)`` in the text at index ``text``. In a
    ``periodic`` run the anchor occurs more than once, so the run may contain duplicate windows.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def find_anchor_runs(texts: Ragged, window_bytes: int, anchor_bytes: int) -> AnchorRuns:
    """Split each text's windows into anchor runs. Requires 8 <= anchor_bytes <= window_bytes."""
    positions, hashes = _find_anchor_changes(texts.values, window_bytes, anchor_bytes)
    eligible_texts = np.flatnonzero(texts.lengths >= window_bytes)
    starts = np.sort(np.concatenate([positions, texts.offsets[eligible_texts]]))
    starts = starts[run_start_mask(starts)]
    text_idx = np.searchsorted(texts.offsets, starts, "right") - 1
    n_windows = texts.lengths - window_bytes + 1
    in_bounds = starts - texts.offsets[text_idx] < n_windows[text_idx]
    starts = starts[in_bounds]
    text_idx = text_idx[in_bounds]
    anchor = hashes[np.searchsorted(positions, starts, "right") - 1]

    run_starts = np.flatnonzero(run_start_mask(anchor) | run_start_mask(text_idx))
    periodic = np.diff(run_starts, append=len(starts)) > 1
    starts, text_idx, offsets = (
        starts[run_starts],
        text_idx[run_starts],
        texts.offsets[text_idx[run_starts]],
    )
    ends = np.minimum(
        np.append(starts, len(texts.values))[1:] - offsets, n_windows[text_idx]
    )
    return AnchorRuns(
        text_idx, starts - offsets, ends, anchor[run_starts].view(np.int64), periodic
    )


def _find_anchor_changes(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor position changes, and the anchor hashes."""
    position_mask = np.uint64((1 << (_CHUNK_SIZE + window_bytes).bit_length()) - 1)
    positions = [np.zeros(0, np.int64)]
    hashes = [np.zeros(0, np.uint64)]
    prev_anchor_pos = -1
    for start in range(0, len(data) - window_bytes + 1, _CHUNK_SIZE):
        chunk_hashes = _hash_substrings(
            data[start : start + _CHUNK_SIZE + window_bytes - 1], anchor_bytes
        )
        # Pack the position into the low bits so the minimum also gives the leftmost argmin.
        keys = (chunk_hashes & ~position_mask) | np.arange(
            len(chunk_hashes), dtype=np.uint64
        )
        min_keys = _sliding_minimum(keys, window_bytes - anchor_bytes + 1)
        changed = run_start_mask(min_keys)
        changed[0] = start + int(min_keys[0] & position_mask) != prev_anchor_pos
        prev_anchor_pos = start + int(min_keys[-1] & position_mask)
        positions.append(start + np.flatnonzero(changed))
        hashes.append(chunk_hashes[min_keys[changed] & position_mask])
    return np.concatenate(positions), np.concatenate(hashes)


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1) * _HASH_MULTIPLIER
    words ^= words >> 32
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes += words[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
