"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size token blocks.

Each source's documents are shuffled by the seed and form a circular stream that is split into blocks. Each
block of the mixture is allocated to the source with the highest quotient weight / (2 * allocated blocks + 1)
among those below their epoch limit. Shards take consecutive ranges of these allocations, which gives integer
quotas that follow the weights in every shard. A source fills its quotas with consecutive blocks from a seeded
starting block, so no data repeats until the source is exhausted, and few documents are split.

`plan_mixture` allocates blocks on the driver from per-source totals. `sample_mixture` selects rows on the cluster.
"""

import heapq
import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.functions.sql import literal
from servery.llm.frames import join_ranges, literal_table, pack_columns, unpack_columns
from servery.operators.joins import lookup_null_safe
from servery.operators.ordering import with_running_aggregates
from servery.operators.sizing import HotKeys

# The plan is built on the driver and broadcast, so a source column with higher cardinality is rejected.
MAX_SOURCES = 100_000

# The block size is reduced until every target spans this many blocks, which keeps rounding error negligible.
_BLOCKS_PER_TARGET = 256

_WORD = literal(r"\S+")

type Source = str | None


@dataclass(frozen=True)
class SourceAllocation:
    """A source's size and target in tokens, its starting block, and its block quota per shard."""

    source: Source
    size: int
    target: float
    first_block: int
    quotas: tuple[int, ...]


@dataclass(frozen=True)
class Mixture:
    shares: tuple[SourceAllocation, ...]
    block_tokens: int
    max_epochs: int
    seed: int


def word_count(text: str) -> str:
    """Return SQL that counts words split on ASCII whitespace (0 for null), for use as `size` in untokenized corpora."""
    return f"CAST(coalesce(regexp_count({text}, {_WORD}), 0) AS bigint)"


def source_sizes(docs: DataFrame) -> dict[Source, int]:
    """Return the total `size` per `source`, in code point order with nulls last. Null or negative sizes count as 0."""
    totals = docs.groupBy(F.expr("CAST(source AS string) AS source")).agg(
        F.expr("sum(greatest(size, 0))")
    )
    sizes = dict(
        totals.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them first."
        )
    return sizes


def plan_mixture(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    tokens: int | None = None,
    max_epochs: int = 3,
    shards: int = 1,
    block_tokens: int = 2048,
    seed: int = 0,
) -> Mixture:
    """Allocate a budget of `tokens` (default: the corpus size) across sources, in blocks of at most `block_tokens`.

    Each target is capped at `max_epochs` times its source's size, and the excess is redistributed by weight.
    If all sources are capped, the mixture is smaller than requested. A source without a weight gets no tokens.
    Null is a valid source, and ties between quotients are broken by the order of `sizes`.
    """
    if (
        min(max_epochs, shards, block_tokens) < 1
        or min(weights.values(), default=0) < 0
    ):
        raise ValueError(
            "max_epochs, shards and block_tokens must be positive, and no weight may be negative"
        )
    source_weights = [Fraction(weights.get(source, 0)) for source in sizes]
    limits = [max_epochs * size for size in sizes.values()]
    targets = capped_shares(
        source_weights, sum(sizes.values()) if tokens is None else tokens, limits
    )

    max_block_sizes = [
        target // _BLOCKS_PER_TARGET
        for target, limit in zip(targets, limits)
        if 0 < target < limit
    ]
    block_size = max(1, min([block_tokens, *max_block_sizes]))
    # Round up, since a source at its limit ends with a partial block.
    caps = [math.ceil(Fraction(limit, block_size)) for limit in limits]
    total_blocks = round(
        sum(
            cap if target == limit else target / block_size
            for target, limit, cap in zip(targets, limits, caps)
        )
    )
    cumulative_blocks = [
        sainte_lague(source_weights, total_blocks * shard // shards, caps)
        for shard in range(shards + 1)
    ]

    allocations = []
    for (source, size), target, source_cumulative in zip(
        sizes.items(), targets, zip(*cumulative_blocks)
    ):
        first_block = random.Random(f"{seed} {source!r}").randrange(
            max(size // block_size, 1)
        )
        quotas = tuple(after - before for before, after in pairwise(source_cumulative))
        allocations.append(
            SourceAllocation(source, size, float(target), first_block, quotas)
        )
    return Mixture(tuple(allocations), block_size, max_epochs, seed)


def capped_shares(
    weights: Sequence[Fraction], total: int, limits: Sequence[int]
) -> list[Fraction]:
    """Split `total` in proportion to `weights`, redistributing any excess over a limit."""
    shares = [Fraction(0)] * len(weights)
    remaining = Fraction(total)
    remaining_weight = sum(weights)
    nonzero_indices = [i for i, weight in enumerate(weights) if weight]
    for i in sorted(nonzero_indices, key=lambda i: limits[i] / weights[i]):
        shares[i] = min(Fraction(limits[i]), remaining * weights[i] / remaining_weight)
        remaining -= shares[i]
        remaining_weight -= weights[i]
    return shares


def sainte_lague(
    weights: Sequence[Fraction], total_blocks: int, caps: Sequence[int]
) -> list[int]:
    """Allocate `total_blocks` by highest Sainte-Lague quotient, without exceeding any source's cap.

    Rounding proportional shares of a slightly smaller total covers all quotients above some divisor in one
    step, so only the remaining blocks, about one per source, are allocated individually.
    """
    allocated = [
        math.floor(share + Fraction(1, 2))
        for share in capped_shares(weights, max(total_blocks - len(weights), 0), caps)
    ]

    def make_heap_entry(i: int) -> tuple[Fraction, int]:
        return -weights[i] / (2 * allocated[i] + 1), i

    heap = sorted(
        make_heap_entry(i)
        for i, weight in enumerate(weights)
        if weight and allocated[i] < caps[i]
    )
    remaining = total_blocks - sum(allocated)
    while remaining and heap:
        _, i = heapq.heappop(heap)
        allocated[i] += 1
        remaining -= 1
        if allocated[i] < caps[i]:
            heapq.heappush(heap, make_heap_entry(i))
    return allocated


def sample_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per sampled document span, with its `shard`, `first_token` and exclusive `end_token`.

    `docs` must have `doc_id`, `source` and `size`. A span covers the whole document, regardless of length,
    unless a shard's quota begins or ends inside it. Documents with no tokens or outside the plan produce no
    rows, nor does empty input. Duplicate rows and rows with a null or shared id are treated as separate
    documents; their content breaks ties in the random order.
    """
    streams, quota_ranges = _compute_layout(mixture)
    total_tokens = sum(allocation.size for allocation in mixture.shares)
    shuffled = pack_columns(
        docs.filter("size > 0"),
        "CAST(source AS string) AS source",
        "CAST(size AS bigint) AS size",
        f"xxhash64({mixture.seed}, CAST(doc_id AS string), CAST(size AS bigint)) AS draw",
    ).selectExpr("*", "xxhash64(CAST(row AS string)) AS content")
    # Sources are few and large, so treat each one as a hot key and split it into buckets.
    bucket_expr = f"shiftright(draw, {63 - total_tokens.bit_length() // 2})"
    hot_keys = HotKeys("true", total_tokens)
    with_offsets = with_running_aggregates(
        shuffled,
        ["source"],
        ["draw", "content"],
        bucket_expr,
        hot=hot_keys,
        offset=("sum", "size"),
    )

    streams_df = literal_table(
        docs.sparkSession, streams, "source string, origin bigint, lap bigint"
    )
    per_epoch = lookup_null_safe(
        with_offsets, F.broadcast(streams_df), ["source"], "inner"
    ).selectExpr(
        "row",
        "size",
        f"explode(sequence(origin + offset, origin + offset + {mixture.max_epochs} * lap, lap)) AS start",
    )
    sampled = join_ranges(
        per_epoch, "start", "start + size - 1", quota_ranges, "shard int"
    )
    first_token = "greatest(low - start, 0)"
    end_token = "least(high + 1 - start, size)"
    return unpack_columns(
        sampled, shard="shard", first_token=first_token, end_token=end_token
    )


def round_to_whole_documents(spans: DataFrame) -> DataFrame:
    """Round a sampled mixture to whole documents by keeping the spans that contain their document's middle token."""
    return spans.filter("first_token <= size DIV 2 AND size DIV 2 < end_token").drop(
        "first_token", "end_token"
    )


def _compute_layout(mixture: Mixture) -> tuple[list[dict], list[dict]]:
    """Map the circular streams to global token offsets; return each stream's start and each quota's range."""
    streams, quota_ranges, origin = [], [], 0
    for allocation in mixture.shares:
        streams.append(
            {"source": allocation.source, "origin": origin, "lap": allocation.size}
        )
        start, limit = (
            origin + allocation.first_block * mixture.block_tokens,
            mixture.max_epochs * allocation.size,
        )
        boundaries = [
            start + min(blocks * mixture.block_tokens, limit)
            for blocks in accumulate(allocation.quotas, initial=0)
        ]
        for shard, (low, end) in enumerate(pairwise(boundaries)):
            if low < end:
                quota_ranges.append({"low": low, "high": end - 1, "shard": shard})
        origin += limit + allocation.size
    return streams, quota_ranges
