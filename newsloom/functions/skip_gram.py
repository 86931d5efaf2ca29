"""Skip-gram with negative sampling (Mikolov et al., 2013) on one bounded shard, inside one task.

The text is split into short spans of words that share negative samples (Ji et al., 2016), so an
update over a thousand words takes three matrix multiplications. Updates use per-word AdaGrad,
which gives rare words larger steps on their few training examples.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WORDS_PER_SPAN = 16
NEGATIVES_PER_SPAN = 8
SPANS_PER_BATCH = 64
# Negative samples are drawn in proportion to word count raised to this power.
NOISE_POWER = 0.75
# Initial value of the AdaGrad accumulator, which dampens each word's first update.
_INITIAL_SQUARED_GRADIENTS = 20
# Padding between documents. It indexes a real word's vector, but its pairs all have zero weight.
_PADDING_ID = -1


@dataclass(frozen=True)
class Word2VecSettings:
    """Training hyperparameters. `n_negatives` is the number of negatives per positive pair."""

    size: int = 3
    min_count: int = 0
    window: int = 5
    seed: int = 0
    n_negatives: int = 5
    step_size: float = 1.2
    n_epochs: int = 2

    def __post_init__(self) -> None:
        if min(self.size, self.window, self.n_negatives, self.n_epochs) < 1:
            raise ValueError(
                "size, window, n_negatives and n_epochs must be at least 1"
            )


def descend(
    vectors: np.ndarray,
    word_ids: np.ndarray,
    doc_indices: np.ndarray,
    settings: Word2VecSettings,
    rng: np.random.Generator,
) -> None:
    """Run one training pass, updating each word's target and context vectors in place.

    `word_ids` is the text as row indices into `vectors`, and `doc_indices` holds the
    non-decreasing document index of each position.
    """
    window = settings.window
    weights = vectors.reshape(-1, settings.size)
    positions = np.arange(len(word_ids)) + (doc_indices + 1) * window
    padded_ids = np.full(positions[-1] + WORDS_PER_SPAN + window, _PADDING_ID)
    padded_ids[positions] = word_ids
    spans = sliding_window_view(padded_ids, WORDS_PER_SPAN + 2 * window)[
        ::WORDS_PER_SPAN
    ]
    noise_cdf = np.cumsum(np.bincount(word_ids) ** NOISE_POWER)
    grad_sq_sums = np.full(len(weights), _INITIAL_SQUARED_GRADIENTS, np.float32)

    order = rng.permutation(len(spans))
    for start in range(0, len(spans), SPANS_PER_BATCH):
        batch = spans[order[start : start + SPANS_PER_BATCH]]
        negatives = np.searchsorted(
            noise_cdf, rng.random((len(batch), NEGATIVES_PER_SPAN)) * noise_cdf[-1]
        )
        row_ids, gradients = compute_gradients(weights, batch, negatives, settings)
        grad_sq_sums[row_ids] += np.einsum("ij,ij->i", gradients, gradients)
        weights[row_ids] += gradients * (
            settings.step_size / np.sqrt(grad_sq_sums[row_ids, None])
        )


def compute_gradients(
    weights: np.ndarray,
    spans: np.ndarray,
    negatives: np.ndarray,
    settings: Word2VecSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the weight rows a batch uses, and the log-likelihood gradient of each.

    Word `w` has its target vector in row `2w` and its context vector in row `2w + 1`. Each span
    includes a context window on both sides, and context weights decay with distance.
    """
    window, width = settings.window, spans.shape[1]
    distance = np.abs(np.arange(width) - np.arange(window, width - window)[:, None])
    decay = (
        np.where(distance > 0, window + 1 - distance, 0).clip(0).astype(np.float32)
        / window
    )
    is_word = (spans != _PADDING_ID).astype(np.float32)
    n_contexts = is_word @ decay.T

    target_rows = 2 * spans[:, window:-window]
    context_rows = 2 * np.hstack([spans, negatives]) + 1
    targets = weights.take(target_rows, axis=0)
    contexts = weights.take(context_rows, axis=0)
    logit_grads = -0.5 - 0.5 * np.tanh(0.5 * targets @ contexts.transpose(0, 2, 1))
    logit_grads[..., :width] = (1 + logit_grads[..., :width]) * decay * is_word[:, None]
    logit_grads[..., width:] *= n_contexts[..., None] * (
        settings.n_negatives / negatives.shape[1]
    )
    logit_grads *= is_word[:, window:-window, None]

    row_ids, inverse = np.unique(
        np.hstack([target_rows, context_rows]) % len(weights), return_inverse=True
    )
    flat_indices = inverse.reshape(-1, 1) * settings.size + np.arange(settings.size)
    partial_grads = np.hstack(
        [logit_grads @ contexts, logit_grads.transpose(0, 2, 1) @ targets]
    )
    gradients = np.zeros((len(row_ids), settings.size), weights.dtype)
    np.add.at(gradients.ravel(), flat_indices.ravel(), partial_grads.ravel())
    return row_ids, gradients
