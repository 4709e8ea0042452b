"""Test connected components against a brute-force all-pairs comparison."""

import random

import pytest

from servery.llm import grouping
from servery.llm.grouping import connected_components, crowded, similar_groups
from tests.llm.corpus import frame, groups_of, physical_plan


def component_roots(components: dict) -> dict:
    return {
        item: min(component)
        for item, component in components.items()
        if item != min(component)
    }


def test_components_of_random_graph_with_hub(wary_spark):
    rng = random.Random(2)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [
        (999, n) for n in range(300, 380)
    ]
    edges += [(5, 5), edges[0]]
    symmetric_edges = {*edges, *((b, a) for a, b in edges)}
    expected = component_roots(
        groups_of(
            {node for edge in edges for node in edge},
            lambda a, b: (a, b) in symmetric_edges,
        )
    )
    assert sorted(
        connected_components(frame(wary_spark, edges, "a int, b int")).collect()
    ) == sorted(expected.items())


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    calls = []
    original_materialize = grouping.materialize
    monkeypatch.setattr(
        grouping, "materialize", lambda df: calls.append(1) or original_materialize(df)
    )
    roots = connected_components(spark.range(256).selectExpr("id AS a", "id + 1 AS b"))
    assert dict(roots.collect()) == dict.fromkeys(range(1, 257), 0)
    assert len(calls) <= 2 * 10


@pytest.mark.parametrize("tile", [3, 256])
def test_groups_match_all_pairs_comparison_within_buckets(spark, tile):
    rng = random.Random(3)
    values = {item: rng.randrange(400) for item in range(150)} | dict.fromkeys(
        range(150, 190), 1000
    )
    buckets = {
        item: {0, rng.randrange(1, 30)} if item % 2 else {rng.randrange(1, 30)}
        for item in values
    }
    rows = [(bucket, item, rng.random()) for item in values for bucket in buckets[item]]
    result = similar_groups(
        crowded(frame(spark, rows, "bucket int, id int, rank double")),
        frame(spark, values.items(), "id int, value int"),
        "abs(a.value - b.value) <= 4",
        tile,
    )
    expected = groups_of(
        values, lambda a, b: buckets[a] & buckets[b] and abs(values[a] - values[b]) <= 4
    )
    assert sorted(result.roots.collect()) == sorted(component_roots(expected).items())
    edges = {frozenset(edge) for edge in result.links.collect()}
    assert all(abs(values[a] - values[b]) <= 4 for a, b in edges)
    assert groups_of(values, lambda a, b: {a, b} in edges) == expected


def test_replicated_items_are_shuffled_in_batches_without_losing_edges(
    spark, monkeypatch
):
    batches = []
    original_links_in_tiles = grouping._links_in_tiles
    monkeypatch.setattr(
        grouping,
        "_links_in_tiles",
        lambda *args: batches.append(original_links_in_tiles(*args)) or batches[-1],
    )
    members = spark.range(122).selectExpr("0 AS bucket", "id", "id AS rank")
    items = spark.range(122)
    result = similar_groups(
        members, items, "a.id DIV 2 = b.id DIV 2", tile=64, per_wave=120
    )
    assert dict(result.roots.collect()) == {item: item - 1 for item in range(1, 122, 2)}
    # Excluding the two leaders leaves 120 members, 119 flagged `outside`. Each is replicated to two tiles: 478 rows.
    assert len(batches) == 4 and result.links.count() == 61


def test_full_tile_is_not_split_by_adaptive_skew_join(spark):
    session = spark.newSession()
    for name in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{name}", "100")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    items = session.range(200, numPartitions=4).selectExpr("id", "struct(id) AS item")
    members = items.selectExpr(
        "0 AS bucket",
        "id",
        "id AS root",
        "true AS outside",
        "200 AS size",
        "200 AS outsiders",
    )
    edges = grouping._links_in_tiles(
        grouping.materialize(members), "true", items, "a.id + b.id = 199", "true", 256
    )
    assert sorted(edge[:2] for edge in edges.collect()) == [
        (item, 199 - item) for item in range(100)
    ]
    assert "skew=true" not in physical_plan(edges)
