"""A small convolutional text classifier (Kim 2014) over hashed word embeddings, with manual backpropagation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

HASH_BITS = 19
EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8

_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_BLOCK_WORDS = 8192
_PRIOR_TEXTS = 20
# All filters are stored at the maximum kernel width; narrower ones are zero-padded.
_KERNEL_MASK = (
    np.arange(_MAX_KERNEL_WIDTH * EMBEDDING_DIM)
    < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None] * EMBEDDING_DIM
).astype(np.float32)


@dataclass
class ConvolutionalNetwork:
    """Binary classifier for texts encoded by ``features.hash_words``. Its size is fixed, so it can always be broadcast."""

    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def train(
        cls, texts: Sequence[np.ndarray], labels: Sequence[int], steps: int, seed: int
    ) -> "ConvolutionalNetwork":
        """Train with stochastic gradient descent on the log loss, sampling the two classes alternately.

        Max pooling only propagates gradients to the highest-scoring words, so rare predictive words would be slow to
        learn. One embedding dimension is therefore initialized from each bucket's log odds ratio (Li et al. 2017).
        """
        rng = np.random.default_rng(seed)
        texts_by_label = [
            [text for text, text_label in zip(texts, labels) if text_label == label]
            for label in (0, 1)
        ]
        filters = (
            rng.normal(0, 0.2, _KERNEL_MASK.shape).astype(np.float32) * _KERNEL_MASK
        )
        embeddings = np.zeros((1 << HASH_BITS, EMBEDDING_DIM), np.float32)
        zeros = np.zeros(len(filters), np.float32)
        if not all(texts_by_label):
            odds = (len(texts_by_label[1]) + 1) / (len(texts_by_label[0]) + 2)
            return cls(embeddings, filters, zeros, zeros, float(np.log(odds)))

        log_odds, is_frequent = _smoothed_log_odds(*texts_by_label)
        embeddings[is_frequent] = rng.normal(
            0, 0.05, (is_frequent.sum(), EMBEDDING_DIM)
        )
        embeddings[:, 0] = log_odds / 4
        weights = rng.normal(0, 0.2, len(filters)).astype(np.float32)
        filters[0], weights[0] = np.arange(filters.shape[1]) == 0, 2
        network = cls(embeddings, filters, zeros, weights, -2.0)
        for step, rate in enumerate(
            np.linspace(0.03, 0, min(steps, 40 * len(texts))).tolist()
        ):
            class_texts = texts_by_label[step % 2]
            network.descend(class_texts[rng.integers(len(class_texts))], step % 2, rate)
        return network

    def logit(self, text: np.ndarray) -> float:
        """Return the text's logit. Long texts are convolved in overlapping blocks, which gives the same pooled values."""
        pooled = np.full(len(self.filters), -np.inf, np.float32)
        for start in range(0, text.shape[1], _BLOCK_WORDS):
            windows = self._windows(
                text[:, start : start + _BLOCK_WORDS + _MAX_KERNEL_WIDTH - 1]
            )[:_BLOCK_WORDS]
            np.maximum(pooled, (self.filters @ windows.T).max(axis=1), out=pooled)
        return (
            float(np.maximum(pooled + self.biases, 0) @ self.weights) + self.intercept
        )

    def descend(self, text: np.ndarray, label: int, rate: float) -> None:
        """Apply one gradient descent step for a single example."""
        if not text.size:
            return
        windows = self._windows(text)
        max_positions = (self.filters @ windows.T).argmax(axis=1)
        hidden = np.maximum(
            (self.filters * windows[max_positions]).sum(axis=1) + self.biases, 0
        )
        scaled_error = rate * (
            float(np.tanh((hidden @ self.weights + self.intercept) / 2)) / 2
            + 0.5
            - label
        )
        activation_grads = scaled_error * self.weights * (hidden > 0)
        embedding_grads = (activation_grads[:, None] * self.filters).reshape(
            -1, EMBEDDING_DIM
        )
        word_positions = (max_positions[:, None] + np.arange(_MAX_KERNEL_WIDTH)).ravel()
        in_bounds = word_positions < text.shape[1]
        np.subtract.at(
            self.embeddings,
            text[:, word_positions[in_bounds]],
            embedding_grads[in_bounds],
        )
        self.filters -= (
            activation_grads[:, None] * windows[max_positions] * _KERNEL_MASK
        )
        self.biases -= activation_grads
        self.weights -= scaled_error * hidden
        self.intercept -= scaled_error

    def _windows(self, text: np.ndarray) -> np.ndarray:
        """Return one sliding window per word: its embedding concatenated with those of the following words."""
        n_words = text.shape[1]
        word_embeddings = np.zeros(
            (n_words + _MAX_KERNEL_WIDTH - 1, EMBEDDING_DIM), np.float32
        )
        self.embeddings.take(text, axis=0).sum(axis=0, out=word_embeddings[:n_words])
        return np.hstack(
            [word_embeddings[i : i + n_words] for i in range(_MAX_KERNEL_WIDTH)]
        )


def _smoothed_log_odds(
    negatives: list[np.ndarray], positives: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bucket's smoothed positive-class log odds ratio, clipped at 0, and whether several texts use it."""
    counts = np.zeros((2, 1 << HASH_BITS))
    for label, texts in enumerate((negatives, positives)):
        for text in texts:
            buckets, occurrences = np.unique(text, return_counts=True)
            counts[label, buckets] += np.minimum(np.sqrt(occurrences), 2)
    class_proportions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_negative, log_positive = np.log(counts / class_proportions + _PRIOR_TEXTS)
    return np.maximum(log_positive - log_negative, 0), counts.sum(axis=0) >= 5
