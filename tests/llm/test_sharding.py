"""Test shard assignment against sequential placement of keys on the hash ring."""

from bisect import bisect_left
from collections import Counter

import pytest

from servery.llm.sharding import (
    assign_shards,
    shard_capacities,
    build_hash_ring,
    ring_position,
    assign_shards_with_duplicates,
    write_shards,
)
from tests.llm.corpus import (
    frame,
    preserves_conflicting_columns,
    with_conflicting_columns,
)


def ids(spark, count):
    return spark.range(count).toDF("doc_id")


@pytest.mark.parametrize("slack", [0, 0.05])
def test_matches_sequential_assignment(spark, slack):
    nodes = build_hash_ring(spark, 7, 4)
    capacities = shard_capacities(1000, 7, slack)
    loads = Counter()
    expected = set()
    positions = (
        ids(spark, 1000)
        .selectExpr(ring_position("CAST(doc_id AS string)"), "doc_id")
        .collect()
    )
    for position, doc_id in sorted(positions):
        start = bisect_left(nodes, (position, 0))
        shard = next(
            node.shard
            for node in nodes[start:] + nodes
            if loads[node.shard] < capacities[node.shard]
        )
        expected.add((doc_id, shard, loads[shard]))
        loads[shard] += 1
    assert (
        set(assign_shards(ids(spark, 1000), 7, virtual_nodes=4, slack=slack).collect())
        == expected
    )


def test_adding_a_shard_reassigns_few_keys(spark):
    before, after = (
        dict(assign_shards(ids(spark, 40_000), num_shards).drop("slot").collect())
        for num_shards in (20, 21)
    )
    assert set(Counter(after.values()).values()) == {1904, 1905}
    assert sum(before[key] != after[key] for key in before) < 0.13 * 40_000


def test_assignment_is_balanced_and_deterministic_with_hot_key_nulls_and_duplicates(
    wary_spark,
):
    rows = (
        [(7, "same")] * 40
        + [(7, f"text {n}") for n in range(20)]
        + [(None, None), (None, ""), (8, "x" * 10**6)]
    )
    actual = assign_shards(
        with_conflicting_columns(frame(wary_spark, rows)).selectExpr(
            "*", "'old' AS SHARD"
        ),
        5,
    ).collect()
    assert preserves_conflicting_columns(actual)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert {(row.shard, row.slot) for row in actual} == {
        (n % 5, n // 5) for n in range(63)
    }
    single_partition, multi_partition = (
        Counter(assign_shards(frame(wary_spark, rows, partitions=n), 5).collect())
        for n in (1, 6)
    )
    assert single_partition == multi_partition


def test_handles_fewer_rows_than_shards_and_rejects_zero_shards(spark):
    assert len({row.shard for row in assign_shards(ids(spark, 3), 40).collect()}) == 3
    assert assign_shards(ids(spark, 0), 40).collect() == []
    with pytest.raises(ValueError):
        assign_shards(ids(spark, 3), 0)


def test_write_shards_round_trip(spark, tmp_path):
    sharded_df = assign_shards(ids(spark, 100), 4)
    path = str(tmp_path / "shards")
    write_shards(sharded_df, path)
    assert set(spark.read.parquet(path).select(sharded_df.columns).collect()) == set(
        sharded_df.collect()
    )


def test_duplicates_are_rarely_adjacent_and_shards_preserve_mixture(wary_spark):
    docs = [(n, "repeated") for n in range(600)] * 3 + [
        (n, "single") for n in range(600, 1200)
    ]
    actual = assign_shards_with_duplicates(
        with_conflicting_columns(frame(wary_spark, docs)), 8
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        docs
    ) and preserves_conflicting_columns(actual)
    id_by_slot = {(row.shard, row.slot): row.doc_id for row in actual}
    assert set(id_by_slot) == {(n % 8, n // 8) for n in range(len(docs))}
    assert (
        sum(
            id_by_slot.get((shard, slot + 1)) == doc_id
            for (shard, slot), doc_id in id_by_slot.items()
        )
        < 10
    )
    assert all(
        45 < count < 105
        for count in Counter(
            row.shard for row in actual if row.text == "single"
        ).values()
    )
