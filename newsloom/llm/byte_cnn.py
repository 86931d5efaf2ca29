"""A small convolutional network that classifies fixed-length windows of bytes."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Token id used to pad a window that extends past the end of its text.
PADDING = 256


@dataclass(frozen=True)
class ByteNetwork:
    """Byte embeddings, filters of several widths, max pooling, ReLU and a softmax layer.

    All filters are stored in one `kernels` matrix, so a single matrix multiplication applies them.
    `reach` masks out the positions beyond each filter's width, keeping those weights at 0.
    """

    weights: dict[str, np.ndarray]
    reach: np.ndarray

    @classmethod
    def untrained(
        cls,
        widths: Sequence[int],
        n_filters: int,
        embedding_dim: int,
        n_classes: int,
        seed: int,
    ) -> "ByteNetwork":
        """Create a randomly initialised network with `n_filters` filters of each width."""
        normal = np.random.default_rng(seed).standard_normal
        fan_in = np.repeat(widths, n_filters) * embedding_dim
        kernel_mask = np.arange(fan_in.max())[:, None] < fan_in
        weights = {
            "embedding": normal((PADDING + 1, embedding_dim)) / 2,
            "kernels": normal(kernel_mask.shape) * kernel_mask / np.sqrt(fan_in),
            "filter_bias": np.zeros(len(fan_in)),
            "output": normal((len(fan_in), n_classes)) / len(fan_in),
            "class_bias": np.zeros(n_classes),
        }
        return cls(
            {name: value.astype(np.float32) for name, value in weights.items()},
            kernel_mask,
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        return self._classify(self._pool(self._convolve(windows)[-1]))

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        token_ids, patches, activations = self._convolve(windows)
        features = self._pool(activations)
        rows = np.arange(len(labels))
        grad_logits = self._classify(features)
        grad_logits[rows, labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ self.weights["output"].T * (features > 0)

        # Max pooling backpropagates only to the position of each filter's largest activation.
        max_indices = activations.argmax(axis=0), rows[:, None]
        grad_patches = grad_pooled[:, :, None] * self.weights["kernels"].T
        used_ids = token_ids[max_indices].ravel()
        grad_by_dim = grad_patches.reshape(len(used_ids), -1).T
        return {
            "embedding": np.stack(
                [np.bincount(used_ids, g, PADDING + 1) for g in grad_by_dim], 1
            ),
            "kernels": np.einsum("wfi,wf->if", patches[max_indices], grad_pooled)
            * self.reach,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": features.T @ grad_logits,
            "class_bias": grad_logits.sum(axis=0),
        }

    def train(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        n_steps: int,
        batch_size: int,
        seed: int,
    ) -> None:
        """Train in place using Adam with learning rate decay and class-balanced sampling.

        A third of the windows are randomly truncated so the model also handles short texts.
        """
        rng = np.random.default_rng(seed)
        inv_freq = 1 / np.bincount(labels)[labels]
        moment1, moment2 = ({name: 0.0 for name in self.weights} for _ in range(2))
        batches = rng.choice(
            len(labels), (n_steps, batch_size), p=inv_freq / inv_freq.sum()
        )
        for step, rows in enumerate(batches, 1):
            lengths = rng.integers(2, 3 * windows.shape[1], (batch_size, 1))
            batch = np.where(
                np.arange(windows.shape[1]) < lengths, windows[rows], PADDING
            )
            lr = (
                0.02
                * (1 - step / (n_steps + 1))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, grad in self.gradients(batch, labels[rows]).items():
                moment1[name] = 0.9 * moment1[name] + 0.1 * grad
                moment2[name] = 0.999 * moment2[name] + 0.001 * grad**2
                self.weights[name] -= (
                    lr * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
                )

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return patch token ids, embeddings and filter activations, by position and window."""
        embedding = self.weights["embedding"]
        kernels = self.weights["kernels"]
        token_ids = sliding_window_view(
            windows.T, len(kernels) // embedding.shape[1], axis=0
        )
        patches = embedding.take(token_ids, axis=0).reshape(*token_ids.shape[:2], -1)
        activations = patches.reshape(-1, len(kernels)) @ kernels
        return token_ids, patches, activations.reshape(*token_ids.shape[:2], -1)

    def _pool(self, activations: np.ndarray) -> np.ndarray:
        return np.maximum(activations.max(axis=0) + self.weights["filter_bias"], 0)

    def _classify(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.weights["output"] + self.weights["class_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Extract `length` token ids from each start offset, padding from its end offset onwards."""
    indices = starts[:, None] + np.arange(length)
    return np.where(
        indices < ends[:, None], data.take(indices, mode="clip"), np.intp(PADDING)
    )
