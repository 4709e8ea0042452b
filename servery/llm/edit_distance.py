"""Exact edit distance threshold checks for text pairs, using a bit-parallel algorithm (Myers, 1999).

Pairs of similar length are vectorized with NumPy, computing only the diagonal band that their threshold allows.
Most dissimilar pairs exceed the threshold within their first third and are rejected early.
Long texts are processed individually, checking lower and upper bounds first as the exact distance takes quadratic time.
"""

from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Longer texts are split into chunks of at most this many characters, preferably at an anchor occurring once in each.
_PIECE = 4096
_ANCHOR = 24
_ANCHORS_TRIED = 8

# Batch limits: fewer pairs are faster without vectorization, and more characters or masks would not fit in the cache.
_FEWEST_PAIRS = 16
_MOST_CHARACTERS = 2**20
_MOST_MASKS = 2**22

# Unrelated texts in the same language average fewer characters per edit than this.
_CHARACTERS_PER_EDIT = 1.5


def within_edits(a: str, b: str, edits: str) -> Column:
    """Check whether the edit distance between two text expressions is at most `edits`. All inputs must be non-null."""
    # Marking the UDF nondeterministic stops Spark from duplicating it or moving it ahead of a cheaper predicate.
    return F.arrow_udf(pairs_within, "boolean").asNondeterministic()(
        F.expr(a), F.expr(b), F.expr(edits)
    )


def pairs_within(a: pa.Array, b: pa.Array, edits: pa.Array) -> pa.Array:
    """Evaluate `within_edits` for one Arrow batch."""
    encoded = pa.concat_arrays([a, b]).dictionary_encode()
    texts = np.array(encoded.dictionary.to_pylist(), object)
    lengths, pairs = (
        np.fromiter(map(len, texts), np.int64),
        encoded.indices.to_numpy().reshape(2, -1).T,
    )
    pairs = np.take_along_axis(pairs, np.argsort(lengths[pairs], axis=1), axis=1)
    shorter, longer = lengths[pairs].T
    limits = np.minimum(edits.to_numpy(), longer)
    within = longer - shorter <= limits

    # Prefilter on prefixes: trimming the same number of characters from both texts never increases their distance.
    cutoffs = (limits * _CHARACTERS_PER_EDIT).astype(np.int64)
    prefixes = texts.astype("U4")[pairs]
    should_prefilter = (
        within & (cutoffs + 64 < shorter * 2 // 3) & (prefixes[:, 0] != prefixes[:, 1])
    )
    for batch, vectorize in _group_pairs_by_length(
        np.flatnonzero(should_prefilter), longer
    ):
        if vectorize:
            within[batch] = (
                _banded_distances(
                    texts, pairs[batch], limits[batch], cutoffs[batch].max()
                )
                <= limits[batch]
            )

    for batch, vectorize in _group_pairs_by_length(np.flatnonzero(within), longer):
        if vectorize:
            within[batch] = (
                _banded_distances(
                    texts, pairs[batch], limits[batch], shorter[batch].max()
                )
                <= limits[batch]
            )
        else:
            within[batch] = [
                _is_within_distance(*texts[pairs[i]], limits[i]) for i in batch
            ]
    return pa.array(within)


def edit_distance_upper_bound(a: str, b: str, chunk_size: int = _PIECE) -> int:
    """Return an upper bound on the edit distance in near-linear time. Exact if either text fits in `chunk_size`."""
    prefix_len = len(commonprefix([a, b]))
    suffix_len = len(commonprefix([a[prefix_len:][::-1], b[prefix_len:][::-1]]))
    a, b = sorted(
        (text[prefix_len : len(text) - suffix_len] for text in (a, b)), key=len
    )
    if len(a) <= chunk_size:
        return _bit_parallel_distance(a, b)
    anchors = (
        (pos, a[pos : pos + _ANCHOR])
        for pos in range(len(a) // 2, len(a), _ANCHOR)[:_ANCHORS_TRIED]
    )
    split_points = (
        (pos, b.find(anchor))
        for pos, anchor in anchors
        if a.count(anchor) == 1 == b.count(anchor)
    )
    i, j = next(split_points, (len(a) // 2, len(b) // 2))
    return edit_distance_upper_bound(
        a[:i], b[:j], chunk_size
    ) + edit_distance_upper_bound(a[i:], b[j:], chunk_size)


def _group_pairs_by_length(
    pair_indices: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, bool]]:
    """Yield batches of indices of similar-length pairs, each with a flag for whether it is worth vectorizing."""
    pending = pair_indices[np.argsort(lengths[pair_indices])]
    while len(pending):
        min_padded_len = lengths[pending[0]] + 64
        batch_end = np.searchsorted(
            lengths[pending[: _MOST_CHARACTERS // min_padded_len + 1]],
            min_padded_len * 3 // 2,
        )
        batch = pending[:batch_end]
        pending = pending[batch_end:]
        yield batch, len(batch) >= _FEWEST_PAIRS and min_padded_len <= _PIECE


def _is_within_distance(shorter: str, longer: str, edits: int) -> bool:
    if (Counter(longer) - Counter(shorter)).total() > edits:
        return False
    if len(shorter) > _PIECE and edit_distance_upper_bound(shorter, longer) <= edits:
        return True
    return edit_distance_upper_bound(shorter, longer, len(shorter)) <= edits


def _bit_parallel_distance(shorter: str, longer: str) -> int:
    """Compute the edit distance, using Python integers as bit vectors for whole columns of the distance matrix."""
    code_points = np.frombuffer(longer.encode("utf-32-le"), "<u4")
    row_mask = 2 ** len(longer) - 1
    match_bits = {
        char: np.packbits(code_points == ord(char), bitorder="little")
        for char in set(shorter)
    }
    masks = {
        char: int.from_bytes(bits.tobytes(), "little")
        for char, bits in match_bits.items()
    }
    v_pos, v_neg = row_mask, 0
    for char in shorter:
        v_pos, v_neg, _, _ = _next_column(masks[char], v_pos, v_neg, 1, 0)
        v_pos &= row_mask
    return len(shorter) + v_pos.bit_count() - v_neg.bit_count()


def _banded_distances(
    texts: np.ndarray, pairs: np.ndarray, edits: np.ndarray, rows: int
) -> np.ndarray:
    """Compute banded distances for (shorter, longer) index pairs into `texts`. Those above `edits` may be overstated.

    Both texts are padded or truncated equally, so that the shorter fills the 64-row blocks covering `rows`. Each
    block depends on the carry from the block above and lags it by one column, so all blocks in the band and all
    pairs advance in a single vectorized step.
    """
    text_ids, inverse = np.unique(pairs, return_inverse=True)
    (shorter, longer), lengths = inverse.reshape(-1, 2).T, np.fromiter(
        map(len, texts[text_ids]), np.int64
    )
    length_diff = lengths[longer] - lengths[shorter]
    num_blocks = int(rows) // 64 + 1
    band_below = int((edits - length_diff).max()) // 2
    band_above = int((edits + length_diff).max()) // 2 + 1
    code_points = (
        texts[text_ids]
        .astype(f"U{64 * num_blocks + band_above}")
        .view(np.uint32)
        .reshape(len(text_ids), -1)
    )
    ranks = np.cumsum(np.bincount(code_points.ravel()) > 0)
    chars = (ranks - 1).take(code_points)
    alphabet_size = ranks[-1]
    if len(text_ids) * num_blocks * alphabet_size > _MOST_MASKS and len(pairs) > 1:
        halves = zip(np.array_split(pairs, 2), np.array_split(edits, 2))
        return np.concatenate(
            [_banded_distances(texts, *half, rows) for half in halves]
        )

    offsets = (
        np.arange(len(text_ids) * num_blocks).reshape(-1, num_blocks) * alphabet_size
    )
    masks = np.zeros(offsets.size * alphabet_size, np.uint64)
    row_bits = 1 << np.arange(64, dtype=np.uint64)
    np.add.at(
        masks,
        (offsets.repeat(64, axis=1) + chars[:, : 64 * num_blocks]).ravel(),
        np.tile(row_bits, offsets.size),
    )
    offsets = offsets[shorter].T.copy()
    columns = chars[longer].T.copy()

    v_neg, carry_neg = np.zeros((2, num_blocks + 1, len(pairs)), np.uint64)
    v_pos, carry_pos = ~v_neg, carry_neg + 1
    last_steps = 65 * num_blocks - 2 + length_diff
    steps = np.arange(last_steps.max() + 2)
    starts = np.maximum((steps + 1 - band_above) // 65, 0).tolist()
    ends = (
        np.minimum(steps, (steps + band_below) // 65).clip(max=num_blocks - 1) + 1
    ).tolist()
    # Distance deltas along the band's lower edge. The distance grows by 64 when the edge moves to the next block.
    deltas = np.full((len(steps), len(pairs)), 64, np.int8)
    for step, (start, end, next_end) in enumerate(zip(starts, ends, ends[1:])):
        band = slice(start, end)
        carry_pos[start], carry_neg[start] = 1, 0
        equal = masks.take(
            offsets[band] + columns[step + 1 - end : step + 1 - start][::-1]
        )
        column = _next_column(
            equal, v_pos[band], v_neg[band], carry_pos[band], carry_neg[band]
        )
        v_pos[band], v_neg[band], h_pos, h_neg = column
        np.right_shift(h_pos, 63, out=carry_pos[start + 1 : end + 1])
        np.right_shift(h_neg, 63, out=carry_neg[start + 1 : end + 1])
        if next_end == end:
            deltas[step] = (carry_pos[end] - carry_neg[end]).view(np.int64)
    return deltas.sum(
        axis=0, dtype=np.int32, initial=64, where=steps[:, None] <= last_steps
    )


def _next_column[Bits: (int, np.ndarray)](
    equal: Bits, rises: Bits, falls: Bits, gain_above: Bits, loss_above: Bits
) -> tuple[Bits, Bits, Bits, Bits]:
    """Return the next column's delta bit vectors: vertical +1, vertical -1, horizontal +1 and horizontal -1."""
    vertical = equal | falls
    matched = equal | loss_above
    horizontal = (((matched & rises) + rises) ^ rises) | matched
    h_pos = falls | ~(horizontal | rises)
    h_neg = rises & horizontal
    h_pos_shifted = h_pos << 1 | gain_above
    h_neg_shifted = h_neg << 1 | loss_above
    return (
        h_neg_shifted | ~(vertical | h_pos_shifted),
        h_pos_shifted & vertical,
        h_pos,
        h_neg,
    )
