"""SimHash line fingerprints (Charikar, 2002) and candidate generation by joining on fingerprint blocks.

A line's features are its character shingles, which wrap around so that its ends count as much as its middle. Each
feature casts a weighted vote on fingerprint bits, and each bit is the sign of its total. By the pigeonhole principle,
two fingerprints that differ in fewer bits than they have blocks match in some block, so the join finds all such pairs.

With uniform weights on all bits, editing 5% of a line would flip bits in every block. The projection is therefore
sparse and heavy-tailed: a shingle's hash assigns it to one of three slots in one block, with a weight that is a
negative power of that hash. Only the highest-weight shingle in each slot votes. A single shingle then usually
determines a block, so the bits flipped by an edit are concentrated in a few blocks.

Shuffling one row per block would cost more than shuffling the lines themselves, so blocks are shuffled as packed
arrays, in waves that are no larger than the lines.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from servery.llm.frames import (
    broadcast_if_small,
    materialize,
    source_bytes,
    materialize_all_with_cleanup,
)
from servery.llm.grouping import wave_shuffle_budget
from servery.llm.words import chunk_slices, find_runs, mix64, salted_hash
from servery.operators.joins import lookup, union_all

# Lines of up to this many characters need only one matching block to be a candidate pair.
SHORT_LINE = 64

# The low bits of a bucket id are its cell: block index * `_CELLS_PER_BLOCK` + a hash modulo `_CELLS_PER_BLOCK`.
_CELLS = 4096
_CELLS_PER_BLOCK = 16

# Buckets that exceed these sizes, overall or within one batch of lines, are not pruned in a single task. Their
# members stay distributed across tasks and are handled by tiling in the grouping step.
_MAX_PRUNABLE_BUCKET_SIZE = 1024
_MAX_PRUNABLE_PER_BATCH = 8

# Bucket id bits from this position up can encode the bucket's size.
_SIZE_BIT = 55

_POSTINGS_PER_TASK = 2**20
_CHUNK_BYTES = 2**16
_EMPTY_SLOT = 2**64 - 1


@dataclass(frozen=True)
class SimHash:
    """Fingerprint settings: up to 256 `blocks` of `block_bits` (at most 63) each. Candidates share `equal_blocks`.

    This covers all fingerprints within a Hamming distance of `blocks` - `equal_blocks`. `widths` holds (minimum line
    length, shingle width) pairs. Narrower shingles tolerate more typos but are shared by more lines.
    """

    blocks: int = 16
    block_bits: int = 32
    equal_blocks: int = 3
    widths: tuple[tuple[int, int], ...] = ((0, 5), (12, 7), (24, 10), (48, 16))

    def by_width(
        self, lengths: np.ndarray, edits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each shingle width with the indices of lines in its length range or within `edits` deletions of it."""
        for (min_length, width), (next_min_length, _) in zip(
            self.widths, (*self.widths[1:], (np.inf, None))
        ):
            yield width, np.flatnonzero(
                (lengths >= min_length) & (lengths - edits < next_min_length)
            )


def shingle_hashes(texts: Sequence[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every shingle. Each text wraps around, with a space between end and start."""
    wrapped_texts = "".join([f"{text} {text[:width].ljust(width)}" for text in texts])
    hashes = np.frombuffer(wrapped_texts.encode("utf-32-le"), "<u4").astype(np.uint64)
    hashed_width = 1
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        hashes = (
            hashes[:-step] * pow(0x9E3779B97F4A7C15, hashed_width, 2**64)
            + hashes[step:]
        )
        hashed_width += step
    counts = np.fromiter(map(len, texts), np.int64) + 1
    is_valid = np.tile([True, False], len(counts)).repeat(
        np.column_stack([counts, np.full_like(counts, width)]).ravel()
    )
    return np.arange(len(counts)).repeat(counts), hashes[is_valid[: len(hashes)]]


def shingle_votes(
    hashes: np.ndarray, salt: int, simhash: SimHash
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's slot (three per block) and vote. The bits of a vote's hash get weight (vote + 1) ** -4."""
    votes = salted_hash(hashes, salt)
    return ((votes & 0xFFFF) * (3 * simhash.blocks) >> 16).view(np.int64), votes


def compute_fingerprints(
    texts: Sequence[str], width: int, simhash: SimHash
) -> np.ndarray:
    """Return one row of blocks per text. Shingles are rehashed with new salts to fill blocks that have no vote yet."""
    (text_indices, hashes), salt = shingle_hashes(texts, width), 0
    slot_votes = np.full(len(texts) * simhash.blocks * 3, _EMPTY_SLOT, np.uint64)
    is_empty, (a, b, c) = (
        np.ones(len(slot_votes) // 3, bool),
        slot_votes.reshape(-1, 3).T,
    )
    while len(text_indices):
        slots, votes = shingle_votes(hashes, salt, simhash)
        slots += text_indices * (3 * simhash.blocks)
        eligible = is_empty[slots // 3] if salt else slice(None)
        np.minimum.at(slot_votes, slots[eligible], votes[eligible])
        is_empty = a & b & c == _EMPTY_SLOT
        needs_rehash = is_empty.reshape(len(texts), -1).any(axis=1).take(text_indices)
        text_indices = text_indices[needs_rehash]
        hashes = hashes[needs_rehash]
        salt = salt + 1
    return (
        _weighted_majority(np.stack([a, b, c])).reshape(len(texts), -1)
        & 2**simhash.block_bits - 1
    )


def block_buckets(lines: DataFrame, simhash: SimHash, similarity: float) -> DataFrame:
    """Return (`bucket`, `id`) for each block that a line (`id`, `wording`, `edits`) shares with a possible candidate.

    Most lines that share a block only have a phrase in common. To prune them early, bucket members are compared by
    length and by one byte of every block. This emits no pairs and introduces no false negatives.
    """
    spark = lines.sparkSession

    def generate_waves() -> Iterator[DataFrame]:
        # Materialize the fingerprints so that a retried task sees the same batches.
        texts = lines.select("id", "wording", "edits")
        schema = "id long, length int, width int, blocks binary"
        fingerprints = materialize(
            texts.mapInArrow(partial(_fingerprint_batches, simhash), schema)
        )
        num_postings = fingerprints.count() * simhash.blocks
        required_waves = (
            num_postings
            * _posting_dtype(simhash).itemsize
            // wave_shuffle_budget(lines, source_bytes(lines))
            + 1
        )
        num_waves = min(required_waves, simhash.blocks)
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        tasks = math.ceil(
            max(num_postings // _POSTINGS_PER_TASK, num_partitions) / num_waves
        )
        for first_block in range(num_waves):
            partition_fn = partial(
                _partition_postings,
                simhash,
                range(first_block, simhash.blocks, num_waves),
                tasks,
            )
            partitioned = fingerprints.mapInArrow(
                partition_fn, "task int, packet binary"
            ).repartitionById(tasks, "task")
            yield partitioned.mapInArrow(
                partial(_prune_postings, simhash, similarity), "bucket long, id long"
            )

    return union_all(materialize_all_with_cleanup(spark, generate_waves))


def renumber_buckets_by_size(buckets: DataFrame) -> DataFrame:
    """Renumber the buckets in (`bucket`, `id`) rows so that much larger buckets get higher ids. Cells are preserved."""
    sizes = broadcast_if_small(
        buckets.groupBy("bucket").count().filter(f"`count` > {_MAX_PRUNABLE_PER_BATCH}")
    )
    size_bits_expr = f"shiftleft(bigint(4 * log2(coalesce(`count`, 1))), {_SIZE_BIT})"
    return lookup(buckets, sizes, "bucket").selectExpr(
        f"{size_bits_expr} | bucket & {2**_SIZE_BIT - 1} AS bucket", "id"
    )


def prefix_buckets(simhash: SimHash) -> str:
    """Return a SQL expression that applies prefix filtering to a line's sorted `buckets`, based on its `length`.

    The lowest of three shared buckets is never among a line's two highest. A line can therefore skip its largest
    buckets, which hold lines that only share a common phrase, without losing any candidates.
    """
    prefix_expr = (
        f"slice(buckets, 1, greatest(size(buckets) - {simhash.equal_blocks - 1}, 0))"
    )
    return f"IF(length <= {SHORT_LINE}, buckets, {prefix_expr})"


def cell_masks(simhash: SimHash) -> dict[str, str]:
    """Return named bitmask aggregates over a line's `bucket`s. Two lines share a bit per block with a common bucket."""
    bit_expr = "shiftleft(1L, int(bucket & 63))"
    word_expr = f"shiftright(bucket & {_CELLS - 1}, 6)"
    word_indices = range((simhash.blocks * _CELLS_PER_BLOCK + 63) // 64)
    return {
        f"cells_{n}": f"bit_or(IF({word_expr} = {n}, {bit_expr}, 0L))"
        for n in word_indices
    }


def are_candidates(equal_blocks: str, simhash: SimHash) -> str:
    """Return a SQL predicate for whether lines `a` and `b` share enough blocks, assuming they share at least one."""
    return f"(greatest(a.length, b.length) <= {SHORT_LINE} OR {equal_blocks} >= {simhash.equal_blocks})"


def _weighted_majority(votes: np.ndarray) -> np.ndarray:
    """Return the bitwise weighted majority of three votes. Unless one outweighs the other two, any two decide a bit."""
    weights, (a, b, c) = (votes != _EMPTY_SLOT) / np.square(
        np.square(votes + 1.0)
    ), mix64(votes)
    return np.where(
        2 * weights.max(axis=0) > weights.sum(axis=0),
        mix64(votes.min(axis=0)),
        a & b | c & (a | b),
    )


def _posting_dtype(simhash: SimHash) -> np.dtype:
    fields = [("bucket", "<u8"), ("id", "<i8"), ("length", "<i4"), ("crowded", "?")]
    return np.dtype([*fields, ("outline", "u1", (simhash.blocks,))])


def _block_dtype(simhash: SimHash) -> np.dtype:
    return np.min_scalar_type(2**simhash.block_bits - 1).newbyteorder("<")


def _fingerprint_batches(
    simhash: SimHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per line and shingle width, with the fingerprint's `blocks` as packed integers."""
    for batch in batches:
        ids = batch["id"].to_numpy()
        lengths = pc.utf8_length(batch["wording"]).to_numpy().astype(np.int32)
        for width, indices in simhash.by_width(lengths, batch["edits"].to_numpy()):
            texts = batch["wording"].take(indices)
            blocks = np.empty((len(indices), simhash.blocks), _block_dtype(simhash))
            for chunk in chunk_slices(texts, _CHUNK_BYTES):
                blocks[chunk] = compute_fingerprints(
                    texts[chunk].to_pylist(), width, simhash
                )
            columns = {
                "id": ids[indices],
                "length": lengths[indices],
                "width": np.full(len(indices), width, np.int32),
            }
            yield pa.RecordBatch.from_pydict(
                columns | {"blocks": pa.array(map(bytes, blocks), pa.binary())}
            )


def _build_postings(
    fingerprints: pa.RecordBatch, simhash: SimHash, wave: range
) -> np.ndarray:
    """Build one posting per fingerprint block in `wave`. `outline` holds one byte of every block in the fingerprint."""
    blocks = np.frombuffer(
        b"".join(fingerprints["blocks"].to_pylist()), _block_dtype(simhash)
    ).reshape(-1, simhash.blocks)
    base_postings = np.zeros(len(blocks), _posting_dtype(simhash))
    base_postings["id"], base_postings["length"], base_postings["outline"] = (
        fingerprints["id"],
        fingerprints["length"],
        blocks,
    )
    keys = blocks[:, wave].astype(np.uint64)
    widths = fingerprints["width"].to_numpy()
    for width in np.unique(widths).tolist():
        keys[widths == width] = salted_hash(keys[widths == width], width)
    cells = np.array(wave, np.uint64) * _CELLS_PER_BLOCK + (keys & _CELLS_PER_BLOCK - 1)
    postings = base_postings.repeat(len(wave))
    postings["bucket"] = (keys // _CELLS * _CELLS + cells).ravel()
    return postings


def _partition_postings(
    simhash: SimHash, wave: range, tasks: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition and pack postings by bucket. Hot buckets are salted; one posting stays in the original task as a flag."""
    for batch in batches:
        postings = _build_postings(batch, simhash, wave)
        postings = postings.take(np.argsort(postings["bucket"]))
        run_starts, sizes = find_runs(postings["bucket"])
        postings["crowded"] = is_hot = np.repeat(sizes > _MAX_PRUNABLE_PER_BATCH, sizes)
        salts = (np.arange(len(postings)) - run_starts.repeat(sizes)) * is_hot
        task_ids = ((postings["bucket"] // _CELLS).view(np.int64) + salts) % tasks
        order = np.argsort(task_ids.astype(np.min_scalar_type(tasks)), kind="stable")
        run_starts, _ = find_runs(task_ids[order])
        packets = pa.array(
            [
                _pack_postings(postings.take(indices))
                for indices in np.split(order, run_starts)[1:]
            ],
            pa.binary(),
        )
        yield pa.RecordBatch.from_pydict(
            {"task": task_ids[order[run_starts]].astype(np.int32), "packet": packets}
        )


def _pack_postings(postings: np.ndarray) -> bytes:
    """Serialize postings in byte-transposed order so that constant bytes compress well in the shuffle."""
    return postings.view(np.uint8).reshape(-1, postings.itemsize).T.copy().tobytes()


def _unpack_postings(packets: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    byte_planes = (
        np.frombuffer(packet, np.uint8).reshape(dtype.itemsize, -1)
        for packet in packets
    )
    return np.frombuffer(b"".join(part.T.copy() for part in byte_planes), dtype)


def _prune_postings(
    simhash: SimHash, similarity: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    postings = _unpack_postings(
        (packet for batch in batches for packet in batch["packet"].to_pylist()),
        _posting_dtype(simhash),
    )
    order = np.argsort(postings["bucket"])
    run_starts, sizes = find_runs(postings["bucket"].take(order))
    is_hot = (sizes > _MAX_PRUNABLE_BUCKET_SIZE) | np.logical_or.reduceat(
        postings["crowded"].take(order), run_starts
    )
    prunable = postings.take(order[np.repeat((sizes > 1) & ~is_hot, sizes)])
    prunable = prunable.take(np.lexsort([prunable["length"], prunable["bucket"]]))
    for candidates in (
        postings.take(order[is_hot.repeat(sizes)]),
        prunable[_has_candidate_match(prunable, simhash, similarity)],
    ):
        yield pa.RecordBatch.from_pydict(
            {name: candidates[name].astype(np.int64) for name in ("bucket", "id")}
        )


def _has_candidate_match(
    postings: np.ndarray, simhash: SimHash, similarity: float
) -> np.ndarray:
    """Return a mask of postings with a possible match in their bucket. Input must be sorted by bucket and length."""
    buckets, lengths, block_bytes = (
        postings[name].copy() for name in ("bucket", "length", "outline")
    )
    has_match = np.zeros(len(postings), bool)
    left = np.arange(len(postings))
    lag = 1
    while len(left := left[left + lag < len(postings)]):
        # The length filter is slightly loose so that rounding cannot exclude a valid pair.
        left = left[
            (buckets[left] == buckets[left + lag])
            & (lengths[left] + 1 > lengths[left + lag] * similarity)
        ]
        match_counts = np.count_nonzero(
            block_bytes.take(left, axis=0) == block_bytes.take(left + lag, axis=0),
            axis=1,
        )
        matched = left[
            (lengths[left + lag] <= SHORT_LINE) | (match_counts >= simhash.equal_blocks)
        ]
        has_match[matched] = has_match[matched + lag] = True
        lag += 1
    return has_match
