"""Deduplicate long byte substrings across a corpus using suffix arrays (Lee et al., 2022).

Suffixes are sorted column by column (see `collection_bwt`), which takes one pass per byte of the longest
string. The input is therefore split into many independent collections of short strings:

1. Split texts into overlapping fragments so that identical windows get the same anchor (see `minimizers`).
   A fragment whose anchor occurs nowhere else cannot contain a duplicate and is not shuffled.
2. Deduplicate the remaining fragments, keeping the earliest position, and shuffle them by anchor. Hot anchors
   are replaced with longer ones until the number of fragments a task receives per anchor is bounded.
3. Sort the fragments' suffixes within each task. Adjacent suffixes whose common prefix is at least a window long
   start with the same window, and the earliest is that window's first occurrence in the corpus. A fragment
   with a unique anchor cannot have such a match, so it skips the sort.
4. Remove the bytes covered by every shuffled window that is not a first occurrence.

Hashes are used only for partitioning; equality is always checked on the bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.functions.sql import exprs
from servery.llm.collection_bwt import collection_bwt, suffix_array
from servery.llm.frames import (
    materialize,
    pack_columns,
    materialize_with_cleanup,
    unpack_columns,
)
from servery.llm.minimizers import split_into_fragments
from servery.llm.postings import find_shared_postings
from servery.llm.words import (
    VALID_TEXT,
    to_list_array,
    chunk_slices,
    find_runs,
    offsets,
    expand_run_lengths,
)
from servery.operators.joins import union_all
from servery.sources.files import TemporaryFolder
from servery.sources.scratch import get_scratch_root

# Anchors with more distinct fragments than this are replaced with longer ones to limit skew.
HOT_KEY_THRESHOLD = 1024

_COLLECTION_BYTES = 2**19
_SEGMENT_CHUNK_BYTES = 2**19

# A range of windows is packed into one integer: the start in the high bits and the length in this many low bits.
_LENGTH_BITS = 16

_DOCUMENT_COLUMNS = ("doc_id", "owner")


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 100, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Add each text's duplicate `spans`, remaining bytes (`kept`) and original size (`n_bytes`).

    A byte of the UTF-8 text is removed if it is part of a `min_bytes`-long substring that also starts earlier:
    in a document with a lower `doc_id`, or at a lower offset in the same document, even if the two overlap.
    Substrings never cross documents and are matched against the original input. Spans (`start`, exclusive `end`)
    are maximal and use zero-based byte offsets, so they may split a multi-byte character. Use
    `make_valid_utf8(CAST(kept AS string))` to convert the result back to text.

    Null text is treated as empty, and long texts are never truncated. Null ids sort first, and different texts
    with the same id are ordered by hash. Rows with the same id and text count as one document and get the same
    result. Empty input returns no rows.
    """
    if not 8 <= min_bytes < 2**_LENGTH_BITS:
        raise ValueError(f"min_bytes must be from 8 to {2**_LENGTH_BITS - 1}")
    texts = pack_columns(docs, "doc_id", f"{VALID_TEXT} AS text").selectExpr(
        "*", "xxhash64(doc_id, text) AS owner"
    )
    candidates = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_candidate_ranges(texts.drop("row"), min_bytes, crowd),
    )

    def repeated_spans(
        candidate_ranges: pa.Array, first_occurrences: pa.Array, text_sizes: pa.Array
    ) -> pa.Array:
        return _repeated_spans(
            min_bytes, candidate_ranges, first_occurrences, text_sizes
        )

    first_occurrences_expr = "filter(firsts, first -> first.doc_id <=> doc_id).windows"
    spans_udf = F.arrow_udf(repeated_spans, "array<struct<start: bigint, end: bigint>>")
    with_spans = texts.join(candidates, "owner", "left").select(
        "row",
        F.expr("CAST(text AS binary) AS bytes"),
        spans_udf(
            *exprs("suspects", first_occurrences_expr, "octet_length(text)")
        ).alias("spans"),
    )
    gap_bounds = (
        "array_prepend(spans.end, 0L), array_append(spans.start, bigint(length(bytes)))"
    )
    segments_expr = f"zip_with({gap_bounds}, (start, end) -> CAST(substring(bytes, start + 1, end - start) AS string))"
    kept_expr = f"CAST(array_join({segments_expr}, '') AS binary)"
    return unpack_columns(
        with_spans, n_bytes="bigint(length(bytes))", spans="spans", kept=kept_expr
    )


def _find_candidate_ranges(texts: DataFrame, window: int, crowd: int) -> DataFrame:
    """Return each `owner`'s candidate window ranges (`suspects`) and the first occurrences among them (`firsts`)."""
    spark = texts.sparkSession
    width = max(window // 20 * 8, 8)
    (total_bytes,) = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    shared_postings = find_shared_postings(
        texts,
        partial(_anchor_postings, window, width),
        2 * total_bytes // (window - width + 2),
    )
    candidates = materialize(
        shared_postings.groupBy("owner").agg(F.expr("collect_set(value) AS suspects"))
    )

    schema = texts.selectExpr(
        *_DOCUMENT_COLUMNS, "0L AS start", "binary(text) AS bytes"
    ).schema
    segments = texts.join(candidates, "owner").mapInArrow(
        partial(_extract_candidate_segments, window), schema
    )
    fragments = _distinct_fragments(materialize(segments), window, width, crowd)
    by_anchor = fragments.repartition("anchor").sortWithinPartitions(
        "anchor", *_DOCUMENT_COLUMNS, "start"
    )
    with TemporaryFolder(spark, get_scratch_root(spark)) as folder:
        folder.create()
        schema = texts.selectExpr(*_DOCUMENT_COLUMNS, "0L AS windows").schema
        first_occurrences = materialize(
            by_anchor.mapInArrow(
                partial(_find_first_occurrences, window, folder.uri), schema
            )
        )
    occurrences_by_owner = first_occurrences.groupBy("owner").agg(
        F.expr("collect_list(struct(doc_id, windows)) AS firsts")
    )
    return candidates.join(occurrences_by_owner, "owner", "left")


def _distinct_fragments(
    segments: DataFrame, window: int, width: int, crowd: int
) -> DataFrame:
    """Split text segments into fragments and deduplicate on `anchor` and `bytes`, keeping the earliest position."""
    schema = segments.selectExpr("*", "0L AS anchor", "false AS recurs").schema
    grouped = segments.mapInArrow(
        partial(_split_into_fragments, window, width), schema
    ).groupBy("anchor", "bytes")
    earliest = grouped.agg(
        *exprs(
            "min(struct(doc_id, owner, start)) AS place", "bool_or(recurs) AS recurs"
        )
    )
    fragments = materialize(earliest.select("place.*", "bytes", "anchor", "recurs"))
    hot_anchors = materialize(
        fragments.groupBy("anchor").count().filter(f"`count` > {crowd}")
    )
    if width == window or hot_anchors.isEmpty():
        return fragments
    hot_fragments = fragments.join(hot_anchors, "anchor", "left_semi").drop(
        "anchor", "recurs"
    )
    resplit_fragments = _distinct_fragments(
        hot_fragments, window, (width + window + 1) // 2, crowd
    )
    return union_all(
        [fragments.join(hot_anchors, "anchor", "left_anti"), resplit_fragments]
    )


def _anchor_postings(
    window: int, width: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    fragments = split_into_fragments(
        texts.cast(pa.large_binary()).to_pylist(), window, width
    )
    ranges = fragments.start << _LENGTH_BITS | fragments.windows
    return fragments.text, fragments.anchor, np.where(fragments.recurs, -ranges, ranges)


def _extract_candidate_segments(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in (batch[chunk] for chunk in chunk_slices(batch["text"])):
            ranges = [
                _merge_ranges(*_unpack_ranges(candidate_ranges))
                for candidate_ranges in rows["suspects"]
            ]
            text_indices, _ = expand_run_lengths(
                np.array([len(starts) for starts, _ in ranges])
            )
            starts, ends = np.concatenate(ranges, axis=1)
            segments = _slice_texts(
                rows["text"].cast(pa.large_binary()).to_pylist(),
                text_indices,
                starts,
                ends + window - 1,
            )
            yield _build_document_batch(
                rows, text_indices, start=starts, bytes=segments
            )


def _split_into_fragments(
    window: int, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in (
            batch[chunk] for chunk in chunk_slices(batch["bytes"], _SEGMENT_CHUNK_BYTES)
        ):
            segments = rows["bytes"].to_pylist()
            fragments = split_into_fragments(segments, window, width)
            fragment_bytes = _slice_texts(
                segments,
                fragments.text,
                fragments.start,
                fragments.start + fragments.windows + window - 1,
            )
            starts = rows["start"].to_numpy()[fragments.text] + fragments.start
            anchors = fragments.anchor.view(np.int64)
            yield _build_document_batch(
                rows,
                fragments.text,
                start=starts,
                bytes=fragment_bytes,
                anchor=anchors,
                recurs=fragments.recurs,
            )


def _find_first_occurrences(
    window: int, folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the window ranges that are first occurrences. Fragments must be sorted by anchor and position."""
    for rows in _rebatch_by_anchor(batches):
        _, anchor_counts = find_runs(rows["anchor"].to_numpy())
        may_repeat = np.repeat(anchor_counts > 1, anchor_counts) | np.asarray(
            rows["recurs"]
        )
        unique_indices = np.flatnonzero(~may_repeat)
        full_ranges = (
            rows["start"].to_numpy() << _LENGTH_BITS
            | pc.binary_length(rows["bytes"]).to_numpy() - window + 1
        )
        yield _build_document_batch(
            rows, unique_indices, windows=full_ranges[unique_indices]
        )
        if may_repeat.any():
            yield _first_occurrences_by_suffix_array(
                window, folder, rows.filter(may_repeat)
            )


def _first_occurrences_by_suffix_array(
    window: int, folder: str, rows: pa.RecordBatch
) -> pa.RecordBatch:
    fragments = rows["bytes"].to_pylist()
    boundaries = offsets([len(fragment) for fragment in fragments])
    bwt, lcp = collection_bwt(
        np.frombuffer(b"".join(fragments), np.uint8), boundaries, folder
    )
    suffixes = suffix_array(bwt, boundaries)[len(fragments) :]
    lcp = lcp[len(fragments) :]
    is_first = np.zeros(boundaries[-1], bool)
    is_first[np.minimum.reduceat(suffixes, np.flatnonzero(lcp < window))] = True
    # Exclude suffixes that are shorter than a window.
    is_first[boundaries[1:, None] - np.arange(1, window)] = False

    starts, ends = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    fragment_indices = np.searchsorted(boundaries, starts, "right") - 1
    text_offsets = (
        rows["start"].to_numpy()[fragment_indices]
        + starts
        - boundaries[fragment_indices]
    )
    return _build_document_batch(
        rows, fragment_indices, windows=text_offsets << _LENGTH_BITS | ends - starts
    )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup anchor-sorted fragments into batches of bounded size, never splitting an anchor across batches."""
    pending = []
    for batch in batches:
        for chunk in chunk_slices(batch["bytes"], _COLLECTION_BYTES):
            rows = pa.concat_batches([*pending, batch[chunk]])
            anchors = rows["anchor"].to_numpy()
            split_index = (
                int(np.searchsorted(anchors, anchors[-1]))
                if rows.nbytes >= _COLLECTION_BYTES
                else 0
            )
            if split_index:
                yield rows[:split_index]
            pending = [rows[split_index:]]
    yield from pending


def _repeated_spans(
    window: int,
    candidate_ranges: pa.Array,
    first_occurrences: pa.Array,
    text_sizes: pa.Array,
) -> pa.Array:
    spans_by_row = [np.empty((2, 0), np.int64)] * len(text_sizes)
    for row in np.flatnonzero(candidate_ranges.is_valid()):
        starts, ends = _merge_ranges(*_unpack_ranges(candidate_ranges[row]))
        first_starts, first_ends = _unpack_ranges(first_occurrences[row])
        # Subtract first occurrences from the candidate ranges: each ends one duplicate range and starts another.
        starts = np.sort(np.concatenate([starts, first_ends]))
        ends = np.minimum(
            np.sort(np.concatenate([ends, first_starts])),
            text_sizes[row].as_py() - window + 1,
        )
        spans_by_row[row] = _merge_ranges(
            starts[starts < ends], ends[starts < ends] + window - 1
        )
    spans = pa.StructArray.from_arrays(
        list(np.concatenate(spans_by_row, axis=1)), ["start", "end"]
    )
    return to_list_array(spans, offsets([len(starts) for starts, _ in spans_by_row]))


def _unpack_ranges(ranges: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    packed = (
        np.sort(ranges.values.to_numpy()) if ranges.is_valid else np.empty(0, np.int64)
    )
    starts, lengths = np.divmod(packed, 2**_LENGTH_BITS)
    return starts, starts + lengths


def _merge_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent ranges and return their starts and ends. Input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    return np.array([starts[is_boundary[:-1]], max_ends[is_boundary[1:]]])


def _slice_texts(
    texts: list[bytes], text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    bounds = zip(text_indices.tolist(), starts.tolist(), ends.tolist())
    return pa.array(
        [texts[index][start:end] for index, start, end in bounds], pa.binary()
    )


def _build_document_batch(
    rows: pa.RecordBatch, indices: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {name: rows[name].take(indices) for name in _DOCUMENT_COLUMNS} | columns
    )
