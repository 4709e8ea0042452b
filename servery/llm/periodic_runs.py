"""Detect and collapse periodic runs: spans of text that repeat the same sequence of words.

Every word in a run occurs at least as many times as the run repeats. A word that is less frequent than that
within a segment cannot be part of a run, so the segment is split there, which can make other words infrequent.
Ordinary prose is pruned in two or three rounds, and only the remaining segments are scanned lag by lag.

Each round is vectorized over all texts in a chunk. No shuffle is required.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from servery.llm.frames import pack_columns, unpack_columns
from servery.llm.words import (
    to_list_array,
    find_runs,
    map_texts,
    offsets,
    expand_run_lengths,
)

_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"

# Rolling captions lose only a few words per round. The lag scan is exact on any segment, so pruning can stop early.
_MAX_ROUNDS = 64

_COMPARISONS_PER_BATCH = 2**20


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: at least `min_repeats` periods (must be 3 or more) and at least `min_words` words."""

    min_repeats: int = 4
    min_words: int = 6


def find_periodic_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Add `runs` (`start`, `length`, `period`) and `collapsed`, the text with each run reduced to its first period.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Runs are maximal and use their
    smallest period; they may overlap and are sorted by start, then period. The collapsed text joins the
    remaining words with single spaces.

    Rows, including duplicates, are processed independently and without truncation, in about O(n log n) for
    n words. A null or blank text has no runs and collapses to an empty string. Empty input returns no rows.
    """
    if rule.min_repeats < 3:
        raise ValueError("min_repeats must be at least 3")
    with_runs = pack_columns(docs, "text").withColumn(
        "found", map_texts(partial(_detect_and_collapse_runs, rule), _RESULT_SCHEMA)
    )
    return unpack_columns(with_runs, runs="found.runs", collapsed="found.collapsed")


def most_repeated_run(runs: str) -> str:
    """Return SQL for the first run with the highest length / period ratio (compared exactly), or null if there is none."""
    has_more_repeats = "run.length * best.period > best.length * run.period"
    return f"aggregate({runs}, get({runs}, 0), (best, run) -> IF({has_more_repeats}, run, best))"


def stable_segments(
    words: np.ndarray, text_offsets: np.ndarray, rule: RunRule
) -> np.ndarray:
    """Repeatedly split texts at infrequent words and return the starts and lengths of the remaining segments."""
    segments = np.stack([text_offsets[:-1], np.diff(text_offsets)])
    stable = []
    while segments.size and len(stable) < _MAX_ROUNDS:
        starts, lengths = segments
        segment_idx, offset_in_segment = expand_run_lengths(lengths)
        positions = starts[segment_idx] + offset_in_segment
        _, inverse, counts = np.unique(
            segment_idx * len(words) + words[positions],
            return_inverse=True,
            return_counts=True,
        )
        is_frequent = counts[inverse] >= rule.min_repeats

        split_starts, split_lengths = find_runs(segment_idx, is_frequent)
        splits = np.stack([positions[split_starts], split_lengths])
        is_candidate = is_frequent[split_starts] & (split_lengths >= rule.min_words)
        is_unchanged = split_lengths == lengths[segment_idx[split_starts]]
        stable.append(splits[:, is_candidate & is_unchanged])
        segments = splits[:, is_candidate & ~is_unchanged]
    return np.concatenate([*stable, segments], axis=1)


def scan_lags(words: np.ndarray, segments: np.ndarray, rule: RunRule) -> np.ndarray:
    """Return the starts, lengths and periods of all runs in the segments, sorted by start and period.

    Lags are scanned in power-of-two bands. A multiple of a run's period falls in a later band than the
    period itself, so it can be skipped because it lies inside a run that was already found.
    """
    runs_by_band = [np.empty((3, 0), np.int64)]
    covered_until = np.zeros(len(words), np.int64)
    for band in range(int(segments[1].max(initial=0) // rule.min_repeats).bit_length()):
        probes = _find_run_candidates(words, segments, 2**band, rule.min_repeats)
        positions, lag, segment_start, segment_end = probes[
            :,
            covered_until[probes[0]] <= probes[0] + (rule.min_repeats - 1) * probes[1],
        ]
        left_length = _match_lengths(
            words, positions - 1, lag, np.minimum(lag, positions - segment_start), -1
        )
        # Only a run's first probe matches less than a full period to its left, so only that probe is extended.
        right_length = _match_lengths(
            words,
            positions,
            lag,
            np.where(left_length < lag, segment_end - lag - positions, 0),
            1,
        )

        runs = np.stack(
            [positions - left_length, left_length + right_length + lag, lag]
        )
        runs = runs[:, runs[1] >= np.maximum(rule.min_words, rule.min_repeats * lag)]
        np.maximum.at(covered_until, runs[0], runs[0] + runs[1])
        np.maximum.accumulate(covered_until, out=covered_until)
        runs_by_band.append(runs)
    runs = np.concatenate(runs_by_band, axis=1)
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _find_run_candidates(
    words: np.ndarray, segments: np.ndarray, min_lag: int, min_repeats: int
) -> np.ndarray:
    """Find words that occur `min_repeats` times at a lag in [`min_lag`, 2 * `min_lag`).

    Returns each candidate's position, lag and segment bounds. A run covers `min_repeats` consecutive multiples
    of its period, so each lag only needs to be probed at its multiples.
    """
    segment_idx, lag_offset = expand_run_lengths(
        np.clip(segments[1] // min_repeats - min_lag + 1, 0, min_lag)
    )
    lags = min_lag + lag_offset
    lag_idx, step = expand_run_lengths(
        (segments[1, segment_idx] - 1) // lags - min_repeats + 2
    )
    start, length = segments[:, segment_idx[lag_idx]]
    probes = np.stack(
        [start + step * lags[lag_idx], lags[lag_idx], start, start + length]
    )
    for repeat in range(1, min_repeats):
        probes = probes[:, words[probes[0]] == words[probes[0] + repeat * probes[1]]]
    return probes


def _match_lengths(
    words: np.ndarray,
    starts: np.ndarray,
    lag: np.ndarray,
    limit: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Count the consecutive words from each start, up to `limit`, that equal the word `lag` positions later."""
    lengths = np.zeros_like(starts)
    active = np.flatnonzero(limit)
    width = 1
    while len(active):
        steps = lengths[active, None] + np.arange(width)
        positions = starts[active, None] + direction * np.minimum(
            steps, limit[active, None] - 1
        )
        matches = (steps < limit[active, None]) & (
            words[positions] == words[positions + lag[active, None]]
        )
        all_match = matches.all(axis=1)
        lengths[active] += np.where(all_match, width, matches.argmin(axis=1))
        active = active[all_match]
        width = min(2 * width, _COMPARISONS_PER_BATCH // (len(active) + 1) + 1)
    return lengths


def _detect_and_collapse_runs(rule: RunRule, texts: pa.Array) -> pa.Array:
    token_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(token_lists.flatten(), "")
    tokens = token_lists.flatten().filter(is_word)
    text_offsets = offsets(
        np.bincount(
            token_lists.value_parent_indices().filter(is_word).to_numpy(),
            minlength=len(texts),
        )
    )
    words = tokens.dictionary_encode().indices.to_numpy()
    start, length, period = scan_lags(
        words, stable_segments(words, text_offsets, rule), rule
    )

    start_counts, end_counts = (
        np.bincount(boundaries, minlength=len(words) + 1)
        for boundaries in (start + period, start + length)
    )
    retained_idx = np.flatnonzero(np.cumsum(start_counts - end_counts)[:-1] == 0)
    retained_tokens = to_list_array(
        tokens.take(retained_idx), np.searchsorted(retained_idx, text_offsets)
    )
    text_start = text_offsets[np.searchsorted(text_offsets, start, "right") - 1]
    runs = pa.StructArray.from_arrays(
        [start - text_start, length, period], ["start", "length", "period"]
    )
    columns = [
        to_list_array(runs, np.searchsorted(start, text_offsets)),
        pc.binary_join(retained_tokens, pa.scalar(" ", texts.type)),
    ]
    return pa.StructArray.from_arrays(columns, ["runs", "collapsed"])
