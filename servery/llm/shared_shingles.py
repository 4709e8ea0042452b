"""Find the exact set of word shingles that occur in more than one text."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from servery.llm.frames import materialize
from servery.llm.postings import find_shared_postings
from servery.llm.words import find_runs, mix64, offsets, split_words, expand_run_lengths
from servery.operators.joins import union_all

# Shingles are processed in this many hash ranges. Each range's shuffle data is freed before the next one starts.
RANGES = 3

_BYTES_PER_WORD = 6

# A posting's value packs the text length into the high bits and the shingle frequency into this many low bits.
_REPEAT_BITS = 31


def shared_shingles(texts: DataFrame, width: int, text_bytes: int) -> DataFrame:
    """Return (`owner`, `length`, `shingle`, `repeats`) for each shingle of a text that also occurs in another text.

    `texts` is a materialized table of distinct texts, keyed by `owner` and totalling about `text_bytes`. `length`
    is the text's shingle count, including repeats. A text with at least one but fewer than `width` words is one shingle.
    """
    expected_postings = text_bytes // (_BYTES_PER_WORD * RANGES)
    postings_by_range = (
        materialize(
            find_shared_postings(
                texts, partial(_build_postings, width, part), expected_postings
            )
        )
        for part in range(RANGES)
    )
    return union_all(postings_by_range).selectExpr(
        "owner",
        f"int(shiftright(value, {_REPEAT_BITS})) AS length",
        "key AS shingle",
        f"int(value & {2**_REPEAT_BITS - 1}) AS repeats",
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased word shingles and the shingle count of each text."""
    words, word_counts = split_words(pc.utf8_lower(texts))
    text_offsets = offsets(word_counts + width)
    padded = np.zeros(text_offsets[-1], np.uint64)
    text_indices, positions = expand_run_lengths(word_counts)
    padded[text_offsets[text_indices] + positions] = words.hashes()
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for step in range(width):
        rolling_hashes *= 0x9E3779B97F4A7C15
        rolling_hashes += padded[step : step + len(rolling_hashes)]
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    text_indices, positions = expand_run_lengths(shingle_counts)
    return mix64(rolling_hashes[text_offsets[text_indices] + positions]), shingle_counts


def _build_postings(
    width: int, part: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    shingles, shingle_counts = hash_shingles(texts, width)
    in_range = np.flatnonzero(shingles // (2**64 // RANGES + 1) == part)
    shingles = shingles[in_range]
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)[in_range]
    order = np.argsort(shingles + mix64(text_indices.view(np.uint64)))
    run_starts, frequencies = find_runs(shingles[order], text_indices[order])
    shingles = shingles[order[run_starts]]
    text_indices = text_indices[order[run_starts]]
    return (
        text_indices,
        shingles,
        shingle_counts[text_indices] << _REPEAT_BITS | frequencies,
    )
