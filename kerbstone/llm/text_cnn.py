"""A convolutional text classifier in NumPy (Kim, 2014).

Each word vector is the sum of the hashed embeddings of the word and its stems, so inflected forms
share parameters. Convolution filters of several widths are followed by global max pooling and a
logistic output layer. A single phrase can therefore determine the label of a text of any length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from kerbstone.llm.arrays import (
    lengths_to_offsets,
    mix,
    offsets_to_row_indices,
    reduce_rows,
    sigmoid,
)
from kerbstone.llm.texts import ALPHANUMERIC, Words, iter_text_chunks, hash_shingles

_BLOCK_WORDS = 2**15


@dataclass(frozen=True)
class CnnSettings:
    """Architecture and training settings. ``buckets`` and ``dimensions`` bound the model size."""

    buckets: int = 2**22
    dimensions: int = 8
    stem_bytes: tuple[int, ...] = (4, 5, 6, 7)
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 400
    batch_texts: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.02
    seed: int = 0


@dataclass
class TextCnn:
    """A text CNN. ``slots`` maps hash buckets to embedding rows; unseen ones use all-zero row 0."""

    settings: CnnSettings
    slots: np.ndarray
    embeddings: np.ndarray
    kernels: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncating it."""
        buckets, offsets = _hash_words_to_buckets(texts, self.settings)
        pooled = np.zeros((len(texts), len(self.biases)), np.float32)
        overlap = self.kernels.shape[1] - 1
        for start in range(0, len(buckets), _BLOCK_WORDS):
            word_slots = self.slots[buckets[start : start + _BLOCK_WORDS + overlap]]
            responses = self.responses(
                word_slots, np.clip(offsets - start, 0, len(word_slots))
            )[:_BLOCK_WORDS]
            block_offsets = np.clip(offsets - start, 0, len(responses))
            pooled = np.maximum(
                pooled, reduce_rows(np.maximum, responses, block_offsets)
            )
        return sigmoid(pooled.astype(np.float64) @ self.weights + self.intercept)

    def responses(self, word_slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply every convolution filter to the window starting at each word."""
        num_filters, width, dimensions = self.kernels.shape
        vectors = sum(self.embeddings.take(column, axis=0) for column in word_slots.T)
        windows = np.zeros((len(word_slots), width, dimensions), np.float32)
        remaining_words = offsets[1:][offsets_to_row_indices(offsets)] - np.arange(
            len(word_slots)
        )
        for shift in range(min(width, len(word_slots))):
            windows[: len(word_slots) - shift, shift] = vectors[shift:]
            windows[remaining_words <= shift, shift] = 0
        flat_windows = windows.reshape(len(word_slots), width * dimensions)
        return flat_windows @ self.kernels.reshape(num_filters, -1).T + self.biases


def train_cnn(texts: pa.Array, labels: np.ndarray, settings: CnnSettings) -> TextCnn:
    """Train the classifier by minimising log loss on class-balanced mini-batches.

    If either class has no examples, return a constant model that predicts the smoothed
    positive rate.
    """
    rng = np.random.default_rng(settings.seed)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        model = _initialise_network(
            np.zeros(settings.buckets, np.int32), np.zeros(1), settings, rng
        )
        model.weights[:] = 0
        model.intercept[:] = np.log(
            (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
        )
        return model

    model = _initialise_network(
        *_compute_word_evidence(texts, labels, settings), settings, rng
    )
    optimiser = _AdamOptimiser(
        [model.kernels, model.biases, model.weights, model.intercept]
    )
    for step in range(settings.steps):
        batch = np.concatenate(
            [
                rng.choice(indices, settings.batch_texts // 2)
                for indices in class_indices
            ]
        )
        buckets, offsets = _hash_words_to_buckets(texts.take(batch), settings)
        dense_grads, grad_slots, embedding_grads = compute_gradients(
            model, model.slots[buckets], offsets, labels[batch]
        )
        decay = 1 - step / settings.steps
        optimiser.step(dense_grads, settings.learning_rate * decay)
        np.subtract.at(
            model.embeddings,
            grad_slots,
            settings.embedding_rate * decay * embedding_grads,
        )
        model.embeddings[0] = 0
    return model


def compute_gradients(
    model: TextCnn, word_slots: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return (dense gradients, embedding indices, embedding gradients) for the mean log loss."""
    responses = model.responses(word_slots, offsets)
    num_filters, width, dimensions = model.kernels.shape
    pooled = np.zeros((len(labels), num_filters), np.float32)
    # Embedding indices of the words in the window selected by max pooling, per text and filter.
    argmax_slots = np.zeros(
        (len(labels), num_filters, width, word_slots.shape[1]), np.int32
    )
    for text_index, (start, end) in enumerate(
        zip(offsets[:-1], offsets[1:], strict=True)
    ):
        if end > start:
            window_starts = start + responses[start:end].argmax(axis=0)
            pooled[text_index] = np.maximum(
                responses[window_starts, np.arange(num_filters)], 0
            )
            positions = window_starts[:, None] + np.arange(width)
            argmax_slots[text_index][positions < end] = word_slots[
                positions[positions < end]
            ]

    logit_grads = (sigmoid(pooled @ model.weights + model.intercept) - labels) / len(
        labels
    )
    response_grads = (logit_grads[:, None] * model.weights * (pooled > 0)).astype(
        np.float32
    )
    windows = model.embeddings[argmax_slots].sum(axis=3)
    kernel_grads = np.einsum("tf,tfwd->fwd", response_grads, windows) * _width_mask(
        model.settings
    )
    word_grads = (response_grads[:, :, None, None] * model.kernels).reshape(
        -1, dimensions
    )
    dense_grads = [
        kernel_grads,
        response_grads.sum(axis=0),
        logit_grads @ pooled,
        logit_grads.sum(keepdims=True),
    ]
    return (
        dense_grads,
        argmax_slots.ravel(),
        np.repeat(word_grads, word_slots.shape[1], axis=0),
    )


def _hash_words_to_buckets(
    texts: pa.Array, settings: CnnSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return word buckets and text offsets. Whole words are hashed twice to mitigate collisions."""
    words = Words.split(texts, ALPHANUMERIC)
    hashes = [words.hashes()] * 2 + [
        words.stem_hashes(size) for size in settings.stem_bytes
    ]
    buckets = np.empty((len(words.starts), len(hashes)), np.int32)
    for column, values in enumerate(hashes):
        buckets[:, column] = mix(values + np.uint64(column)) % np.uint64(
            settings.buckets
        )
    return buckets, words.bounds


def _compute_word_evidence(
    texts: pa.Array, labels: np.ndarray, settings: CnnSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Assign a slot to each bucket seen in at least two texts and score its evidence for label 1.

    Max pooling backpropagates to only one window per filter, so a randomly initialised model rarely
    finds the few predictive words in long texts. These scores warm-start the embeddings.
    """
    doc_freq, positive_docs = np.zeros(settings.buckets, np.int32), []
    for buckets, label in _skip_near_duplicates(texts, labels, settings):
        unique_buckets = np.unique(buckets)
        doc_freq[unique_buckets] += 1
        if label:
            positive_docs.append(unique_buckets)
    vocabulary = np.flatnonzero(doc_freq >= 2)
    doc_freq = np.append(0, doc_freq[vocabulary])
    slots = np.zeros(settings.buckets, np.int32)
    slots[vocabulary] = np.arange(1, len(vocabulary) + 1)

    positive_docs = [
        doc_slots[doc_slots > 0] for doc_slots in map(slots.take, positive_docs)
    ]
    positive_freq = np.bincount(np.concatenate(positive_docs), minlength=len(doc_freq))
    hashes_per_word = 2 + len(settings.stem_bytes)
    return (
        slots,
        _fit_noisy_or(positive_docs, doc_freq)
        + _estimate_word_reliability(doc_freq, positive_freq) / hashes_per_word,
    )


def _skip_near_duplicates(
    texts: pa.Array, labels: np.ndarray, settings: CnnSettings
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each text's buckets and label, skipping near-duplicates with the same label.

    A text is skipped if most of its bottom-k shingle sketch has already been seen. Near-duplicates
    would otherwise make all of their words appear predictive.
    """
    seen_shingles = set()
    for chunk in iter_text_chunks(texts):
        buckets, offsets = _hash_words_to_buckets(texts[chunk], settings)
        for doc_buckets, label in zip(
            np.split(buckets, offsets[1:-1]), labels[chunk].tolist(), strict=True
        ):
            hashes, _ = hash_shingles(
                doc_buckets[:, 0], lengths_to_offsets([len(doc_buckets)]), 5
            )
            sketch = {(label, value) for value in np.sort(hashes)[:8].tolist()}
            if 2 * len(sketch & seen_shingles) <= len(sketch):
                yield doc_buckets, label
            seen_shingles |= sketch


def _estimate_word_reliability(
    doc_freq: np.ndarray, positive_freq: np.ndarray
) -> np.ndarray:
    """Return the posterior probability that each word almost always occurs with label 1."""
    base_rate = (positive_freq.sum() + 1) / (doc_freq.sum() + 2)
    reliable_rate = 0.97
    prior_odds = 1 / 3000
    log_odds = positive_freq * np.log(reliable_rate / base_rate)
    log_odds += (doc_freq - positive_freq) * np.log(
        (1 - reliable_rate) / (1 - base_rate)
    )
    return sigmoid(log_odds + np.log(prior_odds))


def _fit_noisy_or(positive_docs: list[np.ndarray], doc_freq: np.ndarray) -> np.ndarray:
    """Fit a noisy-OR model by EM and return each word's probability of causing label 1 alone."""
    slots = np.concatenate(positive_docs)
    doc_indices = offsets_to_row_indices(
        lengths_to_offsets([len(doc_slots) for doc_slots in positive_docs])
    )
    word_probs = np.full(len(doc_freq), 1e-3)
    for _ in range(30):
        doc_probs = -np.expm1(np.bincount(doc_indices, np.log1p(-word_probs)[slots]))
        # Smooth with two negative pseudo-counts per word to avoid overfitting to rare words.
        word_probs = (
            word_probs
            * np.bincount(slots, 1 / (doc_probs[doc_indices] + 1e-3), len(doc_freq))
            / (doc_freq + 2)
        )
    return word_probs


def _initialise_network(
    slots: np.ndarray,
    evidence: np.ndarray,
    settings: CnnSettings,
    rng: np.random.Generator,
) -> TextCnn:
    """Initialise a random network whose first dimension and first filter propagate ``evidence``."""
    mask = _width_mask(settings)
    embeddings = (
        rng.standard_normal((len(evidence), settings.dimensions), np.float32) * 0.01
    )
    embeddings[:, 0] = evidence
    embeddings[0] = 0
    kernels = rng.standard_normal(mask.shape, np.float32) * 0.3 * mask
    weights = rng.standard_normal(len(mask), np.float32) * 0.1
    kernels[0, 0, 0] = weights[0] = 3
    biases = np.zeros(len(mask), np.float32)
    intercept = np.full(1, -2, np.float32)
    return TextCnn(settings, slots, embeddings, kernels, biases, weights, intercept)


def _width_mask(settings: CnnSettings) -> np.ndarray:
    """Return a mask of valid kernel positions, as all filters are padded to the maximum width."""
    widths = np.repeat(settings.widths, settings.filters_per_width)
    within_width = np.arange(widths.max()) < widths[:, None]
    return np.repeat(within_width[:, :, None], settings.dimensions, axis=2)


class _AdamOptimiser:
    def __init__(self, parameters: list[np.ndarray]):
        self.state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self.steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        for (param, first_moment, second_moment), grad in zip(
            self.state, gradients, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
