"""A small convolutional classifier for byte windows, with training and inference in NumPy.

The model is a byte embedding, convolution filters of several widths, global max pooling, and a
softmax layer that outputs class probabilities.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Pads a window past the end of its text. This byte never occurs in valid UTF-8.
PAD_BYTE = 0xFF
_WINDOWS_PER_MATMUL = 512


@dataclass(frozen=True)
class ByteCnn:
    """Model weights. Narrower filters are right-padded with zeros to the maximum width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def at_random(
        cls,
        num_classes: int,
        widths: Sequence[int],
        num_filters: int,
        embed_dim: int,
        rng: np.random.Generator,
    ) -> "ByteCnn":
        """Randomly initialise a model with ``num_filters`` filters of each width."""
        fan_in = np.repeat(widths, num_filters)[:, None] * embed_dim
        mask = np.arange(max(widths) * embed_dim) < fan_in
        weights = (
            rng.normal(size=(256, embed_dim)),
            mask * rng.normal(size=mask.shape) / np.sqrt(fan_in),
            np.zeros(len(mask)),
            rng.normal(size=(len(mask), num_classes)) / len(mask),
            np.zeros(num_classes),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    @property
    def weights(self) -> dict[str, np.ndarray]:
        return {field.name: getattr(self, field.name) for field in fields(self)}

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per byte window."""
        starts = range(0, len(windows), _WINDOWS_PER_MATMUL)
        pooled = np.vstack(
            [self._pool(windows[i : i + _WINDOWS_PER_MATMUL]) for i in starts]
        )
        return self._softmax(np.maximum(pooled + self.filter_bias, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteCnn":
        """Compute mean cross-entropy gradients, which flow only through each filter's argmax."""
        batch_size = len(windows)
        embed_dim = self.embedding.shape[1]
        patches = sliding_window_view(self._padded(windows), self._width, axis=1)
        inputs = self.embedding.take(patches, axis=0).reshape(
            -1, self._width * embed_dim
        )
        feature_maps = (self.filters @ inputs.T).reshape(
            len(self.filters), batch_size, -1
        )
        max_indices = feature_maps.argmax(axis=2).T
        hidden = np.maximum(feature_maps.max(axis=2).T + self.filter_bias, 0)

        grad_logits = self._softmax(hidden)
        grad_logits[np.arange(batch_size), labels] -= 1
        grad_logits /= batch_size
        grad_pooled = grad_logits @ self.output.T * (hidden > 0)
        argmax_bytes = patches[np.arange(batch_size)[:, None], max_indices]
        argmax_inputs = self.embedding.take(argmax_bytes, axis=0).reshape(
            *max_indices.shape, -1
        )
        taps = np.arange(len(self.filters) * self._width).reshape(-1, self._width)
        grad_by_tap_and_byte = np.bincount(
            (256 * taps + argmax_bytes).ravel(),
            grad_pooled.repeat(self._width),
            256 * taps.size,
        )
        return ByteCnn(
            embedding=grad_by_tap_and_byte.reshape(-1, 256).T
            @ self.filters.reshape(-1, embed_dim),
            filters=np.einsum("wf,wfi->fi", grad_pooled, argmax_inputs)
            * (self.filters != 0),
            filter_bias=grad_pooled.sum(axis=0),
            output=hidden.T @ grad_logits,
            output_bias=grad_logits.sum(axis=0),
        )

    @property
    def _width(self) -> int:
        return self.filters.shape[1] // self.embedding.shape[1]

    def _padded(self, windows: np.ndarray) -> np.ndarray:
        return np.pad(windows, ((0, 0), (0, self._width - 1)), constant_values=PAD_BYTE)

    def _pool(self, windows: np.ndarray) -> np.ndarray:
        """Convolve and max-pool. A position-major layout makes each patch a contiguous slice."""
        embedded = (
            self.embedding.take(self._padded(windows).T, axis=0)
            .transpose(0, 2, 1)
            .copy()
        )
        pooled = np.full((len(self.filters), len(windows)), -np.inf, embedded.dtype)
        response = np.empty_like(pooled)
        for position in range(windows.shape[1]):
            patch = embedded[position : position + self._width].reshape(
                -1, len(windows)
            )
            np.maximum(pooled, np.matmul(self.filters, patch, out=response), out=pooled)
        return pooled.T

    def _softmax(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    model: ByteCnn,
    windows: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
    batch_size: int = 96,
    learning_rate: float = 0.02,
) -> None:
    """Train the model in place using Adam, with the learning rate decaying linearly to zero.

    About half of the windows in each batch are randomly truncated so the model handles short texts.
    """
    width = windows.shape[1]
    exp_avg = {name: np.zeros_like(weights) for name, weights in model.weights.items()}
    exp_avg_sq = {
        name: np.zeros_like(weights) for name, weights in model.weights.items()
    }
    for step in range(1, steps + 1):
        indices = rng.integers(len(windows), size=batch_size)
        mask = np.arange(width) < rng.integers(
            width // 8 + 1, 2 * width, size=(batch_size, 1)
        )
        gradients = model.gradients(
            np.where(mask, windows[indices], PAD_BYTE), labels[indices]
        )
        lr = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradients.weights.items():
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.001 * (gradient**2 - exp_avg_sq[name])
            model.weights[name] -= (
                lr * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
            )
