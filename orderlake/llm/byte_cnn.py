"""A small convolutional network that classifies fixed-length windows of bytes.

Filters of several widths are convolved over one-hot bytes, followed by global max pooling and a
softmax layer. On one-hot input a convolution reduces to a sum of embedding lookups, one per byte
in the receptive field, so the one-hot matrix is never materialized.
"""

from dataclasses import dataclass

import numpy as np

from orderlake.llm.ragged import Ragged, ranges

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 24

# This byte never occurs in UTF-8.
_PADDING = 0xFF
_STRIDE = WINDOW_BYTES - max(FILTER_WIDTHS) + 1
_WINDOWS_PER_STEP = 32


def byte_windows(texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into padded windows; return the windows, text indices and unpadded lengths.

    Windows overlap just enough for the widest filter to cover every byte n-gram of a text.
    """
    counts = np.maximum(-((WINDOW_BYTES - _STRIDE - texts.lengths) // _STRIDE), 1)
    window_idx = ranges(np.zeros_like(counts), counts)
    text_idx = window_idx.owners
    start = window_idx.values * _STRIDE
    lengths = np.minimum(texts.lengths[text_idx] - start, WINDOW_BYTES)
    padded = np.append(texts.values, np.zeros(WINDOW_BYTES, np.uint8))
    all_windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_BYTES)
    return (
        _pad_windows(all_windows[texts.offsets[text_idx] + start], lengths),
        text_idx,
        lengths,
    )


@dataclass(frozen=True)
class ByteCnn:
    """Byte-level CNN. ``filters`` holds one kernel of shape (width, 256, n_filters) per width."""

    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, n_classes: int, rng: np.random.Generator) -> "ByteCnn":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        filters = [
            init_weights(width, 256, FILTERS_PER_WIDTH) for width in FILTER_WIDTHS
        ]
        weights = init_weights(len(filters) * FILTERS_PER_WIDTH, n_classes)
        return cls(filters, weights, np.zeros(n_classes, np.float32))

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.weights, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities per window, using small batches that fit in the CPU cache."""
        batches = np.split(
            windows, range(_WINDOWS_PER_STEP, len(windows), _WINDOWS_PER_STEP)
        )
        pooled = [
            [_compute_activations(f, batch).max(axis=0) for f in self.filters]
            for batch in batches
        ]
        return self._softmax(np.maximum(np.block(pooled), 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each of ``parameters``."""
        activations = [_compute_activations(kernel, windows) for kernel in self.filters]
        features = np.maximum(
            np.hstack([activation.max(axis=0) for activation in activations]), 0
        )
        logit_grads = self._softmax(features)
        logit_grads[np.arange(len(windows)), labels] -= 1
        logit_grads /= len(windows)

        filter_grads = []
        feature_grads = np.hsplit(
            (logit_grads @ self.weights.T) * (features > 0), len(self.filters)
        )
        for kernel, activation, upstream_grad in zip(
            self.filters, activations, feature_grads
        ):
            # Max pooling routes the gradient only to the bytes at each filter's argmax.
            max_positions = activation.argmax(axis=0)
            grad = np.zeros_like(kernel)
            for offset, byte_grads in enumerate(grad):
                input_bytes = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(
                    byte_grads,
                    (input_bytes, np.arange(FILTERS_PER_WIDTH)),
                    upstream_grad,
                )
            filter_grads.append(grad)
        return [*filter_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    texts: Ragged, labels: np.ndarray, steps: int, seed: int, batch_size: int = 64
) -> ByteCnn:
    """Train a model on texts labelled 0 to n - 1, using Adam and class-balanced sampling.

    Some windows are randomly truncated so that the model also learns to classify short texts.
    """
    rng = np.random.default_rng(seed)
    model = ByteCnn.untrained(labels.max() + 1, rng)
    windows, text_idx, lengths = byte_windows(texts)
    labels = labels[text_idx]
    sample_weights = lengths / np.bincount(labels, lengths)[labels]
    first_moments, second_moments = (
        [np.zeros_like(p) for p in model.parameters] for _ in range(2)
    )

    batches = rng.choice(
        len(windows), (steps, batch_size), p=sample_weights / sample_weights.sum()
    )
    for step, batch_idx in enumerate(batches, 1):
        truncated = _pad_windows(
            windows[batch_idx], rng.integers(4, 2 * WINDOW_BYTES, batch_size)
        )
        grads = model.gradients(truncated, labels[batch_idx])
        step_size = (
            0.03 * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for parameter, grad, m, v in zip(
            model.parameters, grads, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)
    return model


def _compute_activations(kernel: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return the convolution output with shape (n_positions, n_windows, n_filters)."""
    bytes_by_position = windows.T
    n_positions = windows.shape[1] - len(kernel) + 1
    activations = kernel[0].take(bytes_by_position[:n_positions], axis=0)
    for offset in range(1, len(kernel)):
        activations += kernel[offset].take(
            bytes_by_position[offset : offset + n_positions], axis=0
        )
    return activations


def _pad_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.where(np.arange(WINDOW_BYTES) < lengths[:, None], windows, _PADDING)
