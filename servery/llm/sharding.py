"""Balanced sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Every shard has many virtual nodes on a hash ring, and a key maps to the first node clockwise from its
hash. Keys are assigned in ring order. If a key's shard is full, it overflows to the next node whose shard
has spare capacity. No shard exceeds its capacity, and most keys keep their shard when a new one is added.

Spark ranks the rows by ring position and counts them per hash range. Only those counts, one per virtual
node, are collected to the driver and converted into contiguous rank ranges that each map to one shard.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from servery.llm.frames import join_ranges, pack_columns, unpack_columns
from servery.operators.ordering import number_rows, with_running_aggregates

_RING_BITS = 62


class VirtualNode(NamedTuple):
    position: int
    shard: int


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's zero-based `shard` and its `slot`, a consecutive zero-based row number within the shard.

    With no `slack`, shard row counts differ by at most one. Otherwise a shard may exceed the mean by that
    fraction, and fewer keys move when the data or the number of shards changes.

    A null key is hashed like any other value. Rows with the same key, including duplicate rows, each get
    their own slot and overflow into other shards if needed, in an order determined by their content. Text
    has no other effect on the assignment. Empty input returns no rows.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    hashed = pack_columns(df, f"{ring_position(f'CAST({key} AS string)')} AS position")
    # The partition id breaks ties between identical rows, so the sort can still spread them across tasks.
    with_sort_keys = hashed.selectExpr(
        "*",
        "xxhash64(CAST(row AS string)) AS content",
        "spark_partition_id() AS origin",
    )
    ranked = number_rows(
        with_sort_keys, ["position", "content", "origin"], "rank", start=0
    )

    nodes = build_hash_ring(df.sparkSession, num_shards, virtual_nodes)
    with_nodes = join_ranges(
        ranked.select("position"),
        "position",
        "position",
        _hash_ranges(nodes),
        "node int",
    )
    counts_by_node = dict(with_nodes.groupBy("node").count().collect())
    rank_ranges = _allocate_rank_ranges(
        nodes,
        counts_by_node,
        shard_capacities(sum(counts_by_node.values()), num_shards, slack),
    )
    assigned = join_ranges(
        ranked, "rank", "rank", rank_ranges, "shard int, first_slot bigint"
    )
    return unpack_columns(assigned, shard="shard", slot="first_slot + rank - low")


def assign_shards_with_duplicates(
    df: DataFrame, num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Run `assign_shards` on a materialized table, spreading out duplicate rows that would otherwise be adjacent.

    Each row's key is salted with its copy number, so duplicates are assigned independently of each other.
    """
    with_ids = pack_columns(df, "monotonically_increasing_id() AS origin")
    hashed = with_ids.selectExpr("*", "xxhash64(CAST(row AS string)) AS content")
    numbered = with_running_aggregates(
        hashed, ["content"], ["origin"], "shiftright(origin, 16)", copy=("sum", "1")
    )
    assigned = assign_shards(
        numbered.select("row", "copy"), num_shards, f"struct(row.{key}, copy)"
    )
    return unpack_columns(assigned, shard="shard", slot="slot")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard and sorted by slot. A large shard is written by several tasks."""
    sorted_rows = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def ring_position(key_expr: str) -> str:
    return f"shiftrightunsigned(xxhash64({key_expr}), {64 - _RING_BITS})"


def build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> list[VirtualNode]:
    """Return all virtual nodes in ring order. A shard's node positions do not depend on the number of shards."""
    shard_expr = f"id DIV {virtual_nodes}"
    nodes = spark.range(num_shards * virtual_nodes).selectExpr(
        ring_position(f"{shard_expr}, id % {virtual_nodes}"), shard_expr
    )
    return sorted(VirtualNode(*node) for node in nodes.collect())


def shard_capacities(total_rows: int, num_shards: int, slack: float) -> list[int]:
    """Return the maximum row count for each shard."""
    if slack:
        return [math.ceil((1 + slack) * total_rows / num_shards)] * num_shards
    return [
        total_rows // num_shards + (shard < total_rows % num_shards)
        for shard in range(num_shards)
    ]


def _hash_ranges(nodes: Sequence[VirtualNode]) -> list[dict]:
    """Return each node's hash range. The range past the last node gets index `len(nodes)`, which wraps to the first."""
    ends = [-1, *(node.position for node in nodes), 2**_RING_BITS - 1]
    ranges = [
        {"low": ends[node] + 1, "high": ends[node + 1], "node": node}
        for node in range(len(nodes) + 1)
    ]
    return [
        hash_range for hash_range in ranges if hash_range["low"] <= hash_range["high"]
    ]


def _allocate_rank_ranges(
    nodes: Sequence[VirtualNode],
    counts_by_node: Mapping[int, int],
    capacities: Sequence[int],
) -> list[dict]:
    """Assign each hash range's rows to the first nodes clockwise with spare capacity, and return the rank ranges."""
    rank_ranges = []
    loads = [0] * len(capacities)
    rank = 0
    for node, remaining in sorted(counts_by_node.items()):
        while remaining:
            shard = nodes[node % len(nodes)].shard
            if allocated := min(remaining, capacities[shard] - loads[shard]):
                rank_ranges.append(
                    {
                        "low": rank,
                        "high": rank + allocated - 1,
                        "shard": shard,
                        "first_slot": loads[shard],
                    }
                )
                loads[shard] += allocated
                rank += allocated
                remaining -= allocated
            node += 1
    return rank_ranges
