"""Variable-byte encoding of unsigned 32-bit integers, with separate control and data streams.

The layout follows Lemire, Kurz and Rupp, "Stream VByte" (2018). A value takes one to four
little-endian data bytes. A control byte stores the byte length minus one for four values, two
bits each, least significant bits first. Every sequence starts a new control byte, so it can be
decoded independently.
"""

import numpy as np

from orderlake.llm.ragged import Ragged, lengths_to_offsets, ranges

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Maps each control byte to a mask of the stored bytes among the sixteen of its four values.
_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None, None] >> _SHIFTS[:, None] & 3)
).reshape(256, 16)


def encode(sequences: Ragged) -> tuple[Ragged, Ragged]:
    """Encode each sequence and return its control bytes and data bytes."""
    control_offsets, slot_mask = _slots(sequences.lengths)
    values = np.zeros(len(slot_mask), "<u4")
    values[slot_mask] = sequences.values
    length_codes = sum(
        (values >= 1 << bits).view(np.uint8) for bits in (8, 16, 24)
    ).reshape(-1, 4)
    control = sum(length_codes[:, slot] << shift for slot, shift in enumerate(_SHIFTS))
    data = np.compress(_stored_byte_mask(control, slot_mask), values.view(np.uint8))
    extra_byte_offsets = lengths_to_offsets(sum(length_codes.T))[control_offsets]
    return Ragged(control, control_offsets), Ragged(
        data, sequences.offsets + extra_byte_offsets
    )


def decode(control: Ragged, data: Ragged, counts: np.ndarray) -> Ragged:
    """Decode the sequences, given the number of values in each."""
    _, slot_mask = _slots(counts)
    byte_indices = np.flatnonzero(_stored_byte_mask(control.values, slot_mask))
    if 4 * len(control.values) != len(slot_mask) or len(byte_indices) != len(
        data.values
    ):
        raise ValueError("the control bytes do not fit the counts or the data bytes")
    values = np.zeros(len(slot_mask), "<u4")
    values.view(np.uint8)[byte_indices] = data.values
    return Ragged.of_lengths(values[slot_mask], counts)


def _slots(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequences' control byte offsets and a mask of the non-padding slots."""
    control_offsets = lengths_to_offsets((counts + 3) // 4)
    slot_mask = np.ones(4 * control_offsets[-1], bool)
    slot_mask[ranges(4 * control_offsets[:-1] + counts, -counts % 4).values] = False
    return control_offsets, slot_mask


def _stored_byte_mask(control: np.ndarray, slot_mask: np.ndarray) -> np.ndarray:
    byte_mask = _BYTE_MASKS.take(control, axis=0).reshape(-1)
    byte_mask[4 * np.flatnonzero(~slot_mask[: 4 * len(control)])] = False
    return byte_mask
