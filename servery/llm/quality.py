"""Score document quality from the labels of the k nearest neighbours in a latent semantic space.

A text's terms are its words and its token shapes: case, digits, punctuation, length, and whether the token
repeats an earlier bigram. Latent semantic analysis reduces their TF-IDF weights to a few dimensions. A bounded
set of labelled vectors is broadcast with the task, and each document is compared with all of them using
blocked matrix multiplication, so the neighbour search is exact and requires no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from servery.llm.training import SampleLimit, labelled_sample
from servery.llm.words import (
    VISIBLE,
    Words,
    chunk_slices,
    map_texts,
    mix64,
    salted_hash,
    split_words,
    expand_run_lengths,
)

# Words and token shapes are each hashed into this many features.
_NUM_HASH_FEATURES = 512
_TEXTS_PER_BLOCK = 256

_BYTE_SHAPES = np.frombuffer(
    bytes(range(256)).translate(
        bytes.maketrans(
            (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
            + bytes(range(128, 256)),
            b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
        )
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class LatentSpace:
    """Each feature's inverse document frequency, and the leading right singular vectors as columns."""

    idf: np.ndarray
    axes: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, dimensions: int) -> "LatentSpace":
        idf = (
            1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
        ).astype(np.float32)
        weighted = _tf_idf(counts, idf)
        eigenvalues, eigenvectors = np.linalg.eigh(
            (weighted.T @ weighted).astype(np.float64)
        )
        components = eigenvectors[:, ::-1][:, :dimensions] * (
            eigenvalues[::-1][:dimensions] > 1e-4
        )
        return cls(idf, components.astype(np.float32))

    def project(self, counts: np.ndarray) -> np.ndarray:
        """Project term counts to unit vectors. A text with no known terms maps to the zero vector."""
        return _l2_normalize(_tf_idf(counts, self.idf) @ self.axes)


@dataclass(frozen=True)
class KnnQualityModel:
    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        blocks = (
            texts[start : start + _TEXTS_PER_BLOCK]
            for start in range(0, len(texts), _TEXTS_PER_BLOCK)
        )
        return np.concatenate([self._vote(term_counts(block)) for block in blocks])

    def _vote(self, counts: np.ndarray) -> np.ndarray:
        has_terms = counts.any(axis=1)
        if not len(self.labels):
            return 0.5 * has_terms
        similarities = self.space.project(counts) @ self.vectors.T
        kth = max(len(self.labels) - self.neighbours, 0)
        thresholds = np.maximum(np.partition(similarities, kth, axis=1)[:, kth], 1e-3)
        text_idx, neighbour_idx = np.nonzero(similarities >= thresholds[:, None])
        weights = (
            similarities[text_idx, neighbour_idx].astype(np.float64) ** self.sharpness
        )
        positive_weight, total_weight = (
            np.bincount(text_idx, votes, len(counts))
            for votes in (weights * self.labels[neighbour_idx], weights)
        )
        return np.divide(
            positive_weight,
            total_weight,
            out=self.labels.mean() * has_terms,
            where=total_weight > 0,
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = SampleLimit(),
    dimensions: int = 48,
    neighbours: int = 9,
    sharpness: float = 8,
) -> KnnQualityModel:
    """Fit on the documents that have a `label` in `labels` (1 = good), or on a uniform sample within `sample_limit`.

    The nearest `neighbours` vote, including ties with the last, weighted by cosine similarity raised to `sharpness`.
    """
    texts, sample_labels = labelled_sample(docs, labels, sample_limit, balanced=False)
    counts = np.zeros((len(texts), 2 * _NUM_HASH_FEATURES), np.float32)
    for chunk in chunk_slices(texts):
        counts[chunk] = term_counts(texts[chunk])
    # Otherwise Arrow's memory pool would retain several times the sample size on the driver through all later jobs.
    del texts
    pa.default_memory_pool().release_unused()
    space = LatentSpace.of(counts, dimensions)
    return KnnQualityModel(
        space,
        space.project(counts),
        np.array(sample_labels, bool).astype(np.float64),
        neighbours,
        sharpness,
    )


def score_quality(docs: DataFrame, model: KnnQualityModel) -> DataFrame:
    """Add `score`, the weighted fraction of neighbours labelled good. It depends only on the row's full text.

    A null, empty or blank text scores 0. A text with no similar examples gets the fraction of good examples, or
    0.5 if there are no examples at all. Duplicate rows get the same score, and empty input returns no rows.
    """
    return docs.withColumn(
        "score", map_texts(lambda texts: pa.array(model.scores(texts)), "double")
    )


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return hashed term frequencies with one row per text: word features followed by token shape features."""
    tokens, token_counts = split_words(texts, VISIBLE)
    text_idx, _ = expand_run_lengths(token_counts)
    hashes = tokens.hashes()
    shapes = np.where(
        _is_repeated_bigram(hashes, text_idx), 0, _hash_token_shapes(tokens)
    )
    flat_indices = [
        text_idx * _NUM_HASH_FEATURES + (terms % _NUM_HASH_FEATURES).astype(np.int64)
        for terms in (hashes, shapes)
    ]
    count_matrices = [
        np.bincount(indices, minlength=len(texts) * _NUM_HASH_FEATURES).reshape(
            -1, _NUM_HASH_FEATURES
        )
        for indices in flat_indices
    ]
    return np.hstack(count_matrices, dtype=np.float32)


def _hash_token_shapes(tokens: Words) -> np.ndarray:
    """Hash each token's bucketed length and the character classes of its first two and last two bytes."""
    data = np.frombuffer(tokens.data, np.uint8)
    last_offset = tokens.lengths - 1
    shapes = np.minimum(last_offset // 3, 5).astype(np.uint64)
    for offset in (
        0,
        np.minimum(last_offset, 1),
        np.maximum(last_offset - 1, 0),
        last_offset,
    ):
        shapes = shapes << 8 | _BYTE_SHAPES[data[tokens.starts + offset]]
    return mix64(shapes)


def _is_repeated_bigram(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that complete a bigram seen earlier in the same text."""
    previous = np.where(np.diff(text_idx, prepend=-1) == 0, np.roll(hashes, 1), 0)
    bigram_ids = (
        pa.array(salted_hash(previous + text_idx.astype(np.uint64), 1) + hashes)
        .dictionary_encode()
        .indices.to_numpy()
    )
    # Ids are assigned in order of first appearance, so a new bigram has a higher id than all earlier ones.
    return np.diff(np.maximum.accumulate(bigram_ids), prepend=-1) == 0


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute sqrt(TF) * IDF, normalising word and shape features separately so they have equal weight in each text."""
    return _l2_normalize(
        (np.sqrt(counts) * idf).reshape(-1, _NUM_HASH_FEATURES)
    ).reshape(counts.shape)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-6)[
        :, None
    ]
    return vectors
