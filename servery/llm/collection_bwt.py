"""Sort the suffixes of a collection of strings column by column (Bauer, Cox, Rosone and Sciortino, 2012).

Iteration k inserts each string's suffix of length k into the Burrows-Wheeler transform (BWT) of the shorter
suffixes, represented by its preceding symbol. Suffixes are never compared: the number of earlier occurrences of
that symbol gives the rank of the next longer suffix, and the minimum longest common prefix (LCP) since its last
occurrence gives that suffix's LCP. Each iteration streams the previous file in blocks and writes a new one.
"""

from typing import NamedTuple
from uuid import uuid4

import numpy as np

from servery.llm.words import offsets
from servery.sources.task_files import open_folder

# Sentinel that precedes the first byte of each string. This byte never occurs in UTF-8.
END_MARKER = 255

BLOCK_RECORDS = 2**17

# Each record packs a suffix's LCP with the previous suffix into the high bits and its BWT symbol into the low bits.
_SYMBOL_BITS = 8


class _LcpUpdates(NamedTuple):
    """One iteration's updates: the affected ranks in ascending order, their LCPs, and a mask of new suffixes."""

    ranks: np.ndarray
    lcps: np.ndarray
    is_new: np.ndarray


def collection_bwt(
    data: np.ndarray,
    boundaries: np.ndarray,
    scratch_uri: str,
    block_size: int = BLOCK_RECORDS,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the BWT and LCP array of the strings in `data` delimited by `boundaries`. Requires at least one string.

    Empty suffixes sort first, and ties are broken by string index. Intermediate files are written under
    `scratch_uri` with a unique prefix, and each is deleted after it is read.
    """
    fs, path = open_folder(scratch_uri)
    prefix = f"{path}/bwt-{uuid4().hex}"
    lengths = np.diff(boundaries)
    dtype = np.min_scalar_type(lengths.max() + 1 << _SYMBOL_BITS)
    active_ids = np.arange(len(lengths))
    updates, size, column = (
        _LcpUpdates(
            active_ids, np.zeros_like(active_ids), np.ones(len(active_ids), bool)
        ),
        0,
        0,
    )
    fs.open_output_stream(f"{prefix}-0").close()

    while len(active_ids):
        symbols = np.full(len(active_ids), END_MARKER, np.uint8)
        unfinished = lengths[active_ids] > column
        symbols[unfinished] = data[boundaries[active_ids[unfinished] + 1] - column - 1]
        new_ranks, scanner = updates.ranks[updates.is_new], _BlockScanner()
        size += len(active_ids)
        input_path = f"{prefix}-{column}"
        output_path = f"{prefix}-{column + 1}"
        with fs.open_input_stream(input_path) as source, fs.open_output_stream(
            output_path
        ) as target:
            for start in range(0, size, block_size):
                length = min(block_size, size - start)
                new, updated = (
                    slice(*np.searchsorted(r, [start, start + length]))
                    for r in (new_ranks, updates.ranks)
                )
                records, is_old = np.empty(length, dtype), np.ones(length, bool)
                records[new_ranks[new] - start], is_old[new_ranks[new] - start] = (
                    symbols[new],
                    False,
                )
                records[is_old] = np.frombuffer(
                    source.read((length - len(symbols[new])) * dtype.itemsize), dtype
                )
                positions = updates.ranks[updated] - start
                records[positions] = (
                    updates.lcps[updated] << _SYMBOL_BITS
                    | records[positions] & END_MARKER
                )
                target.write(records)
                scanner.add(records, is_old)
        fs.delete_file(input_path)
        active_ids = active_ids[np.argsort(symbols, kind="stable")[: unfinished.sum()]]
        updates, column = scanner.next_changes(len(lengths)), column + 1

    with fs.open_input_stream(output_path) as source:
        records = np.frombuffer(source.read(), dtype)
    fs.delete_file(output_path)
    return records.astype(np.uint8), records >> _SYMBOL_BITS


def suffix_array(bwt: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Recover each suffix's start offset from a `collection_bwt` result by traversing all strings backwards."""
    num_strings = len(boundaries) - 1
    lf_mapping = np.empty(len(bwt), np.int64)
    starts = np.empty(len(bwt), np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(
        num_strings, num_strings + len(bwt)
    )
    ranks = np.arange(num_strings)
    positions = boundaries[1:]
    while len(ranks):
        starts[ranks] = positions
        unfinished = bwt[ranks] != END_MARKER
        ranks = lf_mapping[ranks[unfinished]]
        positions = positions[unfinished] - 1
    return starts


class _BlockScanner:
    """Incrementally computes the next iteration's LCP updates from the current iteration's blocks."""

    def __init__(self) -> None:
        self._seen = np.zeros(END_MARKER, np.int64)
        # Minimum LCP since each symbol's last occurrence. The first suffix starting with a symbol gets an LCP of 0.
        self._least_since = np.full(END_MARKER, -1)
        self._found: list[tuple[np.ndarray, ...]] = []

    def add(self, records: np.ndarray, is_old: np.ndarray) -> None:
        bwt = records.astype(np.uint8)
        order = np.argsort(bwt, kind="stable")
        symbol_starts = np.searchsorted(
            bwt, np.arange(END_MARKER + 1, dtype=np.uint8), sorter=order
        )
        present = np.flatnonzero(np.diff(symbol_starts))

        # Both a new suffix and its successor need an LCP. The successor's symbol may be the first in a later block.
        is_new = ~is_old[order[: symbol_starts[END_MARKER]]]
        needs_lcp = is_new | np.roll(is_new, 1)
        needs_lcp[symbol_starts[present]] = True
        idx = np.flatnonzero(needs_lcp)
        symbols = bwt[order[idx]]
        local_ranks = idx - symbol_starts[symbols]

        lows = np.concatenate(
            [
                np.where(local_ranks, order[idx - 1] + 1, 0),
                order[symbol_starts[present + 1] - 1] + 1,
            ]
        )
        highs = np.concatenate([order[idx], np.full(len(present), len(records))])
        minima, tail_minima = np.split(
            _range_minima(records, lows, highs).astype(np.int64) >> _SYMBOL_BITS,
            [len(idx)],
        )
        lcps = (
            np.where(
                local_ranks, minima, np.minimum(minima, self._least_since[symbols])
            )
            + 1
        )
        self._found.append(
            (symbols, self._seen[symbols] + local_ranks, lcps, is_new[idx])
        )

        self._seen += np.diff(symbol_starts)
        self._least_since = np.minimum(
            self._least_since, int(records.min()) >> _SYMBOL_BITS
        )
        self._least_since[present] = tail_minima

    def next_changes(self, num_empty_suffixes: int) -> _LcpUpdates:
        symbols, symbol_ranks, lcps, is_new = map(np.concatenate, zip(*self._found))
        order = np.argsort(symbols, kind="stable")
        ranks = num_empty_suffixes + offsets(self._seen)[symbols] + symbol_ranks
        return _LcpUpdates(ranks[order], lcps[order], is_new[order])


def _range_minima(
    values: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range [low, high]. Index `len(values)` is treated as the dtype's maximum."""
    padded = np.append(values, np.full(2, np.iinfo(values.dtype).max, values.dtype))
    # Descending order keeps `reduceat` from reducing the gaps between ranges.
    descending = np.argsort(lows)[::-1]
    minima = np.empty(len(lows), values.dtype)
    minima[descending] = np.minimum.reduceat(
        padded, np.column_stack([lows, highs + 1]).take(descending, 0).ravel()
    )[::2]
    return minima
