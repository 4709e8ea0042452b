"""Tokenize Arrow batches of texts and hash the words using vectorized NumPy operations."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

VALID_TEXT = "make_valid_utf8(coalesce(text, ''))"

# Bytes of text that a task converts to arrays at a time. A longer text gets its own chunk.
CHUNK_BYTES = 2**21


def _byte_set(ascii_chars: str) -> bytes:
    return bytes(code > 127 or chr(code) in ascii_chars for code in range(256))


LETTERS = _byte_set(string.ascii_letters)
LETTERS_AND_DIGITS = _byte_set(string.ascii_letters + string.digits)
VISIBLE = _byte_set(string.ascii_letters + string.digits + string.punctuation)

_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values, using the SplitMix64 multipliers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def salted_hash(values: np.ndarray, salt: int) -> np.ndarray:
    """Hash values so that equal values with different salts get different hashes."""
    return mix64(values + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64))


def offsets(run_lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(run_lengths, dtype=np.int64)])


def expand_run_lengths(run_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within its run, given the lengths of consecutive runs."""
    run_indices = np.repeat(np.arange(len(run_lengths)), run_lengths)
    return run_indices, np.arange(len(run_indices)) - offsets(run_lengths)[run_indices]


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def to_list_array(
    values: np.ndarray | pa.Array, list_offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array from the slices of `values` between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), values)


@dataclass(frozen=True)
class Words:
    """Word spans in a UTF-8 buffer, which must have at least eight bytes of padding after the last span."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, index: np.ndarray | slice) -> "Words":
        return Words(self.data, self.starts[index], self.lengths[index])

    def read(self, offset: np.ndarray | int, size: int) -> np.ndarray:
        """Read up to `size` bytes (at most eight) of each word, starting at `offset`, as an integer."""
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return (
            sliding_view[self.starts + offset]
            & _LOW_BYTES[np.minimum(self.lengths - offset, size)]
        )

    def suffixes(self, size: int) -> np.ndarray:
        return self.read(np.maximum(self.lengths - size, 0), size)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = mix64(self.read(0, 8))
        long_indices = np.flatnonzero(self.lengths > 8)
        tail_block_counts = (self.lengths[long_indices] - 1) // 8
        word_indices, block_indices = expand_run_lengths(tail_block_counts)
        block_hashes = mix64(
            self[long_indices[word_indices]].read(8 * (block_indices + 1), 8)
            + mix64(block_indices.astype(np.uint64) + 1)
        )
        hashes[long_indices] += np.add.reduceat(
            block_hashes, offsets(tail_block_counts)[:-1]
        )
        return hashes

    def distinct(self) -> tuple["Words", np.ndarray]:
        """Return the distinct words and each original word's index into them."""
        encoded = pa.array(self.hashes()).dictionary_encode()
        inverse_indices = encoded.indices.to_numpy()
        unique_indices = np.empty(len(encoded.dictionary), np.int64)
        unique_indices[inverse_indices] = np.arange(len(self))
        return self[unique_indices], inverse_indices


def split_words(
    texts: pa.Array, word_bytes: bytes = LETTERS_AND_DIGITS
) -> tuple[Words, np.ndarray]:
    """Tokenize texts into runs of `word_bytes`, returning the words and each text's word count.

    Non-ASCII punctuation, symbols and emoji also delimit words. Each text in the buffer is preceded by one line feed.
    """
    data = b"\n".join([b"", *texts.cast(pa.large_binary()).to_pylist(), bytes(8)])
    is_word_byte = np.frombuffer(bytearray(data.translate(word_bytes)), bool)
    is_word_byte[_find_multibyte_symbols(np.frombuffer(data, np.uint8))] = False
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2].copy()
    text_offsets = np.searchsorted(
        starts, offsets(pc.binary_length(texts).to_numpy() + 1)
    )
    return Words(data, starts, boundaries[1::2] - starts), np.diff(text_offsets)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that split `texts` into chunks of about `chunk_bytes` bytes."""
    byte_offsets = offsets(pc.binary_length(texts).to_numpy() + 1)
    start = 0
    while start < len(texts):
        end = max(
            int(
                np.searchsorted(
                    byte_offsets, byte_offsets[start] + chunk_bytes, "right"
                )
            )
            - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def map_texts(func: Callable[[pa.Array], pa.Array], sql_type: str) -> Column:
    """Return a column that applies `func` to `text` in chunks. Nulls are passed as empty strings."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunk_slices(texts)])

    return F.arrow_udf(apply_in_chunks, sql_type)(F.expr(VALID_TEXT))


def _find_multibyte_symbols(data: np.ndarray) -> np.ndarray:
    """Return the positions of all bytes encoding U+0080 to 00BF, U+2000 to 2BFF, U+3000 to 303F or U+1F000 to 1FFFF."""
    lead_positions = np.flatnonzero(data >= 0xC2)
    first = data[lead_positions]
    second = data[lead_positions + 1]
    masks_by_length = {
        2: first == 0xC2,
        3: (first == 0xE2) & (second <= 0xAF) | (first == 0xE3) & (second == 0x80),
        4: (first == 0xF0) & (second == 0x9F),
    }
    return np.concatenate(
        [
            lead_positions[mask] + offset
            for length, mask in masks_by_length.items()
            for offset in range(length)
        ]
    )
