"""Split texts into fragments so that identical byte windows fall in fragments with the same anchor.

A window's anchor is its minimizer (Roberts et al., 2004): its fixed-width substring with the lowest hash.
Adjacent windows usually share an anchor, and a fragment is a run of consecutive windows that do.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from servery.llm.words import find_runs, offsets, expand_run_lengths

# Number of windows hashed per block, chosen to keep the arrays in the CPU cache.
_BLOCK = 2**14
_POSITION_BITS = 32


class Fragments(NamedTuple):
    """Per-fragment arrays: text index, start offset, window count, anchor, and whether the anchor recurs within it."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def split_into_fragments(
    texts: Sequence[bytes], window_size: int, anchor_width: int
) -> Fragments:
    """Group all windows of `window_size` bytes into fragments by anchor. `anchor_width` must be at least 8 bytes."""
    text_offsets = offsets([len(text) for text in texts])
    num_candidates = window_size - anchor_width + 1
    data = b"".join([*texts, bytes(window_size)])
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    blocks = (
        (low, min(low + _BLOCK, text_offsets[-1] + 1))
        for low in range(0, text_offsets[-1] + 1, _BLOCK)
    )
    positions = np.concatenate(
        [
            _find_minimizer_positions(words, low, high, anchor_width, num_candidates)
            for low, high in blocks
        ]
    )

    starts = np.union1d(find_runs(positions)[0], text_offsets)
    text_idx = np.searchsorted(text_offsets, starts[:-1], "right") - 1
    starts, ends = starts[:-1], np.minimum(
        starts[1:], text_offsets[text_idx + 1] - window_size + 1
    )
    text_idx, starts, ends = (
        column[starts < ends] for column in (text_idx, starts, ends)
    )
    anchors = _hashes(words, positions[starts], anchor_width)

    # In a periodic region the anchor's position changes with nearly every window, but its hash stays the same.
    run_starts, run_lengths = find_runs(text_idx, anchors)
    window_counts = ends[run_starts + run_lengths - 1] - starts[run_starts]
    run_idx, fragment_idx = expand_run_lengths(-(-window_counts // num_candidates))
    text_idx, offset_in_run = (
        text_idx[run_starts[run_idx]],
        fragment_idx * num_candidates,
    )
    start = starts[run_starts[run_idx]] + offset_in_run - text_offsets[text_idx]
    return Fragments(
        text_idx,
        start,
        np.minimum(window_counts[run_idx] - offset_in_run, num_candidates),
        anchors[run_starts[run_idx]],
        run_lengths[run_idx] > 1,
    )


def _find_minimizer_positions(
    words: np.ndarray, low: int, high: int, anchor_width: int, num_candidates: int
) -> np.ndarray:
    """Return the position of the leftmost minimum hash for each window starting in [`low`, `high`)."""
    end = high + num_candidates - 1
    minima = _hashes(
        words, slice(low, end), anchor_width
    ) << _POSITION_BITS | np.arange(low, end, dtype=np.uint64)
    covered = 1
    while step := min(covered, num_candidates - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.uint32)


def _hashes(words: np.ndarray, positions: np.ndarray | slice, width: int) -> np.ndarray:
    hashes = np.uint64(width)
    for offset in (*range(0, width - 8, 8), width - 8):
        hashes = (hashes ^ words[offset:][positions]) * 0x9E3779B97F4A7C15
        hashes ^= hashes >> 32
    return hashes
