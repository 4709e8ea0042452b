"""A convolutional text classifier (Kim, 2014) in NumPy: hashed embeddings, filters, max pooling.

A word's embedding is the sum of the table rows that the word and its prefixes hash to, so unseen forms of a
known stem are recognised. Each row records its feature's full hash, so colliding features get a zero vector.

Max pooling passes gradients only to the argmax windows, so a randomly initialized network would rarely
find one insult among a thousand words. The first embedding dimension is therefore initialized to each
feature's log-odds in the training set, and one filter of each width is initialized to read that dimension.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from servery.llm.words import (
    Words,
    chunk_slices,
    offsets,
    salted_hash,
    split_words,
    expand_run_lengths,
)

_PREFIX_BYTES = (4, 5, 6, 7)
_WINDOWS_PER_BLOCK = 8192


@dataclass(frozen=True)
class CnnSettings:
    table_rows: int = 2**18
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 3
    min_steps: int = 150
    batch_texts: int = 32
    learning_rate: float = 0.05
    embedding_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class _EncodedTexts:
    """Texts encoded as one sequence of indices into `rows`, the embedding table rows of each distinct word.

    Padding separates the texts. Windows that start in `[borders[i], borders[i + 1])` belong to text i.
    """

    rows: np.ndarray
    sequence: np.ndarray
    borders: np.ndarray


class TextCnn:
    """A binary CNN text classifier. The last embedding row is all zeros and represents padding and unknown features."""

    def __init__(
        self, texts: pa.Array, labels: np.ndarray, settings: CnnSettings = CnnSettings()
    ):
        """Fit to 0/1 labels with AdaGrad. Training is deterministic for the same examples in the same order."""
        rng = np.random.default_rng(settings.seed)
        self.span = max(settings.widths)
        self.owners = np.zeros(settings.table_rows, np.uint64)
        self.table = rng.normal(
            0, 0.02, (settings.table_rows + 1, settings.dimensions)
        ).astype(np.float32)
        self.table[-1] = 0
        features, scores = _rank_features(texts, labels)
        slots, top_indices = np.unique(
            features % settings.table_rows, return_index=True
        )
        self.owners[slots], self.table[slots, 0] = (
            features[top_indices],
            scores[top_indices],
        )

        # All filters are padded to the maximum width; the mask keeps the padding weights at zero.
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self.mask = (
            np.arange(self.span * settings.dimensions)
            < widths[:, None] * settings.dimensions
        )
        self.filters = (rng.normal(0, 0.1, self.mask.shape) * self.mask).astype(
            np.float32
        )
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.output = rng.normal(0, 0.1, len(widths)).astype(np.float32)
        log_odds_filters = slice(None, None, settings.filters_per_width)
        self.filters[log_odds_filters, :: settings.dimensions] = self.mask[
            log_odds_filters, :: settings.dimensions
        ]
        self.output[log_odds_filters] = 1 / len(settings.widths)
        self.output_bias = np.array(
            [_log_odds(labels.sum() + 0.1, (1 - labels).sum() + 1)], np.float32
        )
        if len(labels):
            self._train(texts, labels, settings, rng)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self._decide(self._pool(self._encode(texts))[0])[1]

    def _encode(self, texts: pa.Array) -> _EncodedTexts:
        words, word_counts = split_words(pc.utf8_lower(texts))
        vocabulary, word_ids = words.distinct()
        features = _features(vocabulary)
        slots = (features % len(self.owners)).astype(np.int64)
        rows = np.full((len(features), len(vocabulary) + 1), len(self.owners))
        rows[:, :-1] = np.where(self.owners[slots] == features, slots, len(self.owners))

        padding = max(self.span - 1, 1)
        text_offsets = offsets(word_counts + padding)
        sequence = np.full(text_offsets[-1] + self.span - 1, len(vocabulary))
        text_indices, positions = expand_run_lengths(word_counts)
        sequence[text_offsets[text_indices] + padding + positions] = word_ids
        return _EncodedTexts(rows, sequence, text_offsets)

    def _vectors(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.table.take(feature_rows, axis=0) for feature_rows in rows)

    def _pool(
        self, encoded: _EncodedTexts, locate: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum activation per text and, if `locate` is set, its argmax window."""
        vectors = self._vectors(encoded.rows)
        text_offsets = encoded.borders
        pooled = np.full(
            (len(self.filters), len(text_offsets) - 1), -np.inf, np.float32
        )
        argmax = np.zeros(pooled.shape, np.int64)
        for start in range(0, text_offsets[-1], _WINDOWS_PER_BLOCK):
            end = min(start + _WINDOWS_PER_BLOCK, text_offsets[-1])
            embedded = vectors.take(
                encoded.sequence[start : end + self.span - 1], axis=0
            )
            windows = sliding_window_view(embedded.ravel(), self.filters.shape[1])[
                :: embedded.shape[1]
            ]
            activations = self.filters @ np.ascontiguousarray(windows).T
            text_indices = np.arange(
                np.searchsorted(text_offsets, start, "right") - 1,
                np.searchsorted(text_offsets, end),
            )
            text_starts = np.maximum(text_offsets[text_indices] - start, 0)
            pooled[:, text_indices] = np.maximum(
                pooled[:, text_indices],
                np.maximum.reduceat(activations, text_starts, axis=1),
            )
            if locate:
                window_to_text = np.repeat(
                    text_indices, np.diff(text_starts, append=end - start)
                )
                filter_indices, positions = np.nonzero(
                    activations == pooled[:, window_to_text]
                )
                argmax[filter_indices, window_to_text[positions]] = start + positions
        return pooled, argmax

    def _decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias[:, None], 0)
        return hidden, _sigmoid(
            (self.output[:, None] * hidden).sum(axis=0, dtype=np.float64)
            + self.output_bias
        )

    def _gradients(
        self, texts: pa.Array, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute the gradients of the mean log loss.

        Returns the dense gradients (filters, filter bias, output, output bias), the embedding rows used and their gradients.
        """
        encoded = self._encode(texts)
        pooled, argmax = self._pool(encoded, locate=True)
        hidden, probabilities = self._decide(pooled)
        grad_logits = (probabilities - labels) / len(labels)
        grad_pooled = np.outer(self.output, grad_logits) * (hidden > 0)

        rows = encoded.rows[
            :, encoded.sequence[argmax[:, :, None] + np.arange(self.span)]
        ]
        windows = self._vectors(rows)
        grad_filters = (
            np.einsum("ft,ftwd->fwd", grad_pooled, windows).reshape(self.mask.shape)
            * self.mask
        )
        grad_windows = grad_pooled[:, :, None, None] * self.filters.reshape(
            len(self.filters), 1, self.span, -1
        )
        active_rows, inverse = np.unique(rows, return_inverse=True)
        grad_embeddings = np.zeros((len(active_rows), self.table.shape[1]))
        np.add.at(grad_embeddings, inverse.reshape(rows.shape), grad_windows)
        grad_embeddings[active_rows == len(self.owners)] = 0
        return (
            [
                grad_filters,
                grad_pooled.sum(axis=1),
                hidden @ grad_logits,
                grad_logits.sum(keepdims=True),
            ],
            active_rows,
            grad_embeddings,
        )

    def _train(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        settings: CnnSettings,
        rng: np.random.Generator,
    ) -> None:
        weights = [self.filters, self.filter_bias, self.output, self.output_bias]
        accumulators = [np.full(weight.shape, 1e-4) for weight in weights]
        embedding_accumulator = np.full((len(self.table), 1), 1e-4)
        for _ in range(
            max(
                settings.min_steps,
                settings.epochs * len(labels) // settings.batch_texts,
            )
        ):
            batch = rng.choice(
                len(labels), min(settings.batch_texts, len(labels)), replace=False
            )
            gradients, active_rows, grad_embeddings = self._gradients(
                texts.take(batch), labels[batch]
            )
            for weight, accumulator, gradient in zip(weights, accumulators, gradients):
                accumulator += gradient**2
                weight -= settings.learning_rate * gradient / np.sqrt(accumulator)
            embedding_accumulator[active_rows] += (grad_embeddings**2).mean(
                axis=1, keepdims=True
            )
            self.table[active_rows] -= (
                settings.embedding_rate
                * grad_embeddings
                / np.sqrt(embedding_accumulator[active_rows])
            )


def _features(words: Words) -> np.ndarray:
    """Return feature hashes, with one row for whole words and one per prefix length."""
    return np.stack(
        [
            words.hashes(),
            *(salted_hash(words.read(0, size), size) for size in _PREFIX_BYTES),
        ]
    )


def _rank_features(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features found in at least two texts, most informative first, and their scores for label 1.

    The score is the log-odds ratio, clipped at 0 and discounted to correct for multiple comparisons.
    """
    features = np.zeros(0, np.uint64)
    positives = np.zeros(0)
    doc_freq = np.zeros(0)
    for chunk in chunk_slices(texts):
        words, word_counts = split_words(pc.utf8_lower(texts[chunk]))
        text_features = [
            np.unique(hashes)
            for hashes in np.split(_features(words), offsets(word_counts)[1:-1], axis=1)
        ]
        feature_labels = np.repeat(
            labels[chunk], [len(hashes) for hashes in text_features]
        )
        features, inverse = np.unique(
            np.concatenate([features, *text_features]), return_inverse=True
        )
        positives = np.bincount(inverse, np.concatenate([positives, feature_labels]))
        doc_freq = np.bincount(
            inverse, np.concatenate([doc_freq, np.ones(len(feature_labels))])
        )

    features = features[doc_freq > 1]
    positives = positives[doc_freq > 1]
    doc_freq = doc_freq[doc_freq > 1]
    negatives = doc_freq - positives
    prior = (labels.sum() + 1) / (len(labels) + 2)
    positive_rate = np.clip(positives / doc_freq, 1e-9, 1 - 1e-9)
    log_likelihood_ratio = positives * np.log(
        positive_rate / prior
    ) + negatives * np.log((1 - positive_rate) / (1 - prior))
    log_odds_ratio = _log_odds(positives + prior, negatives + 1 - prior) - _log_odds(
        prior, 1 - prior
    )
    scores = np.maximum(log_odds_ratio, 0) * _sigmoid(
        log_likelihood_ratio - np.log1p(len(features) / 10)
    )
    order = np.argsort(-log_likelihood_ratio, kind="stable")
    return features[order], scores[order]


def _log_odds(
    positives: np.ndarray | float, negatives: np.ndarray | float
) -> np.ndarray:
    return np.log(positives / negatives)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
