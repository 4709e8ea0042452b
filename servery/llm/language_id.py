"""Word-level language identification with a linear-chain conditional random field (Lafferty et al., 2001).

A word's features are its prefixes, suffixes and byte trigrams, the word itself, and the set of languages
whose frequent-word lexicon contains it. Learned transition weights resolve ambiguous words from context.
Labels are document-level, so training concatenates segments of different documents into code-switched
sequences. The cost per word is cubic in the number of languages, so the model suits up to a few dozen.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from servery.functions.sql import literal
from servery.llm.chains import forward_backward
from servery.llm.frames import pack_columns, unpack_columns
from servery.llm.training import SampleLimit, labelled_sample
from servery.llm.words import (
    LETTERS,
    Words,
    chunk_slices,
    map_texts,
    offsets,
    salted_hash,
    split_words,
    expand_run_lengths,
)

UNDETERMINED = "und"

_AFFIX_BYTES = (1, 2, 3, 4)
_RESULT_SCHEMA = "struct<lang: string, score: double, spans: array<struct<lang: string, start: bigint, end: bigint>>>"
_LETTER = literal(r"\p{L}")


@dataclass(frozen=True)
class CrfSettings:
    """CRF hyperparameters. Each training step samples `batch_stretches` segments, `switches` + 1 per sequence."""

    feature_bits: int = 18
    lexicon_words: int = 2000
    steps: int = 200
    batch_stretches: int = 128
    stretch_words: int = 40
    switches: int = 3
    learning_rate: float = 0.1
    seed: int = 0


class LanguageCrf:
    def __init__(
        self, texts: pa.Array, langs: list[str], settings: CrfSettings = CrfSettings()
    ):
        """Fit by maximising the conditional likelihood with AdaGrad. Training is deterministic."""
        self.languages = sorted(set(langs))
        self.feature_bits = settings.feature_bits
        self.weights = np.zeros(
            (len(self.languages), 2**settings.feature_bits), np.float32
        )
        self.transitions = np.zeros((len(self.languages),) * 2)
        labels = np.array([self.languages.index(lang) for lang in langs], np.int64)
        self.lexicons = [
            _find_frequent_words(texts.filter(labels == label), settings.lexicon_words)
            for label in np.unique(labels)
        ]
        if len(self.languages) > 1:
            self._train(texts, labels, settings)

    def label(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's top language by expected word share, that share, and spans of the most likely labels."""
        words, word_counts = split_words(pc.utf8_lower(texts), LETTERS)
        text_idx, positions = expand_run_lengths(word_counts)
        languages = pa.array(self.languages or [UNDETERMINED])
        marginals = np.zeros((1, len(words)))
        if self.languages:
            vocabulary, vocab_idx = words.distinct()
            scores = self._scores(*self._features(vocabulary)).take(vocab_idx, axis=1)
            marginals = forward_backward(
                scores, self.transitions, positions == word_counts[text_idx] - 1
            ).marginals()
        lang_shares = np.stack(
            [np.bincount(text_idx, row, len(texts)) for row in marginals]
        ) / np.maximum(word_counts, 1)

        predictions = marginals.argmax(axis=0)
        first_word_idx = np.flatnonzero(
            (positions == 0) | (np.diff(predictions, prepend=-1) != 0)
        )
        last_word_idx = np.append(first_word_idx, len(words))[1:] - 1
        text_offsets = (
            offsets(pc.utf8_length(texts).to_numpy() + 1)[text_idx[first_word_idx]] + 1
        )
        continuation_offsets = np.flatnonzero(
            np.frombuffer(words.data, np.uint8) & 0xC0 == 0x80
        )
        start, end = (
            byte_offsets
            - np.searchsorted(continuation_offsets, byte_offsets)
            - text_offsets
            for byte_offsets in (
                words.starts[first_word_idx],
                words.starts[last_word_idx] + words.lengths[last_word_idx],
            )
        )
        flat_spans = pa.StructArray.from_arrays(
            [languages.take(predictions[first_word_idx]), start, end],
            ["lang", "start", "end"],
        )
        spans = pa.ListArray.from_arrays(
            offsets(np.bincount(text_idx[first_word_idx], minlength=len(texts))),
            flat_spans,
        )
        result = [
            languages.take(lang_shares.argmax(axis=0)),
            np.minimum(lang_shares.max(axis=0), 1),
            spans,
        ]
        return pa.StructArray.from_arrays(result, ["lang", "score", "spans"])

    def _features(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return hashed features as parallel arrays of word indices and weight column indices."""
        hashes = words.hashes()
        lexicon_membership = np.zeros(len(words), np.uint64)
        for lexicon in self.lexicons:
            lexicon_membership = salted_hash(lexicon_membership, 1) + pc.is_in(
                hashes, lexicon
            ).to_numpy(zero_copy_only=False)
        affixes = [
            affix
            for size in _AFFIX_BYTES
            for affix in (words.read(0, size), words.suffixes(size))
        ]
        word_features = [hashes, lexicon_membership, *affixes]
        word_idx, offset = expand_run_lengths(np.maximum(words.lengths - 2, 0))
        feature_hashes = [
            salted_hash(value, salt)
            for salt, value in enumerate(
                [*word_features, words[word_idx].read(offset, 3)]
            )
        ]
        columns = (np.concatenate(feature_hashes) >> (64 - self.feature_bits)).view(
            np.int64
        )
        return (
            np.concatenate(
                [np.tile(np.arange(len(words)), len(word_features)), word_idx]
            ),
            columns,
        )

    def _scores(self, word_idx: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.bincount(word_idx, row.take(columns)) for row in self.weights],
            dtype=np.float32,
        )

    def _train(
        self, texts: pa.Array, labels: np.ndarray, settings: CrfSettings
    ) -> None:
        rng = np.random.default_rng(settings.seed)
        weight_grad_sq = np.ones_like(self.weights)
        transition_grad_sq = np.ones_like(self.transitions)
        for _ in range(settings.steps):
            words, targets, end_mask = _sample_code_switched_sequences(
                texts, labels, settings, rng
            )
            vocabulary, vocab_idx = words.distinct()
            word_idx, columns = self._features(vocabulary)
            posterior = forward_backward(
                self._scores(word_idx, columns)[:, vocab_idx],
                self.transitions,
                end_mask,
            )

            active_columns, column_idx = np.unique(columns, return_inverse=True)
            residuals = (
                targets == np.arange(len(self.languages))[:, None]
            ) - posterior.marginals()
            gradient = np.stack(
                [
                    np.bincount(column_idx, np.bincount(vocab_idx, row)[word_idx])
                    for row in residuals
                ]
            )
            weight_grad_sq[:, active_columns] += gradient**2
            self.weights[:, active_columns] += (
                settings.learning_rate
                * gradient
                / np.sqrt(weight_grad_sq[:, active_columns])
            )

            gradient = -posterior.transition_counts()
            transition_idx = np.flatnonzero(~end_mask[:-1])
            np.add.at(
                gradient, (targets[transition_idx], targets[transition_idx + 1]), 1
            )
            transition_grad_sq += gradient**2
            # Use a higher learning rate: each word updates many feature weights, but each transition updates only one.
            self.transitions += (
                10 * settings.learning_rate * gradient / np.sqrt(transition_grad_sq)
            )


def fit_language_id(
    docs: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = SampleLimit(),
    settings: CrfSettings = CrfSettings(),
) -> LanguageCrf:
    """Train on documents with a language `label` in `labels`, or on a balanced sample within `sample_limit`."""
    return LanguageCrf(
        *labelled_sample(docs, labels, sample_limit, balanced=True), settings
    )


def identify_languages(docs: DataFrame, model: LanguageCrf) -> DataFrame:
    """Add `lang_pred`, its expected word share as `score`, and `spans` (lang, start, end), without a shuffle.

    Span offsets are zero-based, end-exclusive and measured in code points. Each text is a single sequence
    regardless of length, only the text column is used, and ties are broken alphabetically by language.
    Null texts and texts without letters get `und`, a score of 0 and no spans. A model trained on no examples
    predicts `und` for every text. Duplicate rows get identical results, and empty input gives empty output.
    """
    labelled = pack_columns(docs, "text").withColumn(
        "found", map_texts(model.label, _RESULT_SCHEMA)
    )
    has_letter = f"text RLIKE {_LETTER}"
    return unpack_columns(
        labelled,
        lang_pred=f"IF({has_letter}, found.lang, '{UNDETERMINED}')",
        score=f"IF({has_letter}, found.score, 0D)",
        spans=f"IF({has_letter}, found.spans, array())",
    )


def _find_frequent_words(texts: pa.Array, max_words: int) -> pa.Array:
    """Return the hashes of the most frequent words, excluding words that occur only once."""
    hashes = [
        split_words(pc.utf8_lower(texts[chunk]), LETTERS)[0].hashes()
        for chunk in chunk_slices(texts)
    ]
    unique_hashes, counts = np.unique(np.concatenate(hashes), return_counts=True)
    top_idx = np.argsort(-counts, kind="stable")[:max_words]
    return pa.array(unique_hashes[top_idx[counts[top_idx] > 1]])


def _sample_code_switched_sequences(
    texts: pa.Array, labels: np.ndarray, settings: CrfSettings, rng: np.random.Generator
) -> tuple[Words, np.ndarray, np.ndarray]:
    """Build code-switched sequences from random segments and return their words, word labels and sequence-end mask."""
    sampled_text_idx, source_idx = np.unique(
        rng.integers(len(texts), size=settings.batch_stretches), return_inverse=True
    )
    words, word_counts = split_words(
        pc.utf8_lower(texts.take(sampled_text_idx)), LETTERS
    )
    segment_lengths = np.minimum(
        rng.integers(1, settings.stretch_words + 1, len(source_idx)),
        word_counts[source_idx],
    )
    segment_starts = offsets(word_counts)[source_idx] + rng.integers(
        word_counts[source_idx] - segment_lengths + 1
    )
    segment_idx, positions = expand_run_lengths(segment_lengths)
    end_mask = np.diff(segment_idx // (settings.switches + 1), append=-1) != 0
    return (
        words[segment_starts[segment_idx] + positions],
        labels[sampled_text_idx][source_idx][segment_idx],
        end_mask,
    )
