"""Compare the generic operators with brute-force results on random rows with one hot key."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from servery.operators.baskets import frequent_pairs
from servery.operators.hierarchy import roll_up_chains, roll_up_nested_sets
from servery.operators.integrity import find_duplicates, find_orphans, find_violations
from servery.operators.joins import filter_new_rows
from servery.operators.ordering import number_rows, with_running_aggregates
from servery.operators.patches import apply_changes
from servery.operators.periods import count_active_spans, join_valid_at, merge_periods
from servery.operators.sizing import find_hot_keys
from servery.sources.scratch import stage
from tests.support.rows import sorted_tuples


@pytest.fixture
def rng():
    return random.Random(7)


def random_skewed_key(rng):
    return rng.choice([1, 1, 1, 2, 3, None])


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("session", ["spark", "wary_spark"])
def test_running_aggregates_cover_exactly_the_preceding_rows(
    request, rng, session, descending
):
    rows = [
        (seq, random_skewed_key(rng), rng.choice([None, rng.randint(-9, 9)]))
        for seq in range(200)
    ]
    df = stage(
        request.getfixturevalue(session).createDataFrame(
            rows, "seq long, key long, value long"
        )
    )
    assert (find_hot_keys(df, ["key"]).condition is None) == (session == "spark")
    aggregates = {
        f"{agg_name}_so_far": (agg_name, "value") for agg_name in ("sum", "max", "last")
    }
    result = with_running_aggregates(
        df, ["key"], ["seq"], "seq DIV 7", descending, **aggregates
    )

    expected = []
    for seq, key, _ in rows:
        preceding_rows = rows[seq + 1 :][::-1] if descending else rows[:seq]
        values = [
            value
            for _, other_key, value in preceding_rows
            if other_key == key and value is not None
        ]
        expected.append(
            (
                seq,
                sum(values),
                max(values, default=None),
                values[-1] if values else None,
            )
        )
    assert sorted_tuples(result, "seq", *aggregates) == expected


def test_running_aggregates_are_correct_when_hot_key_limit_is_exceeded(wary_spark):
    df = wary_spark.range(6000).selectExpr("id AS seq", "id % 1500 AS key")
    result = with_running_aggregates(
        df, ["key"], ["seq"], "seq DIV 2000", earlier=("sum", "1")
    )
    assert result.filter("earlier <> seq DIV 1500").isEmpty()


def test_rows_are_numbered_without_gaps_across_partitions(wary_spark, rng):
    values = rng.sample(range(-(10**12), 10**12), 500)
    numbered = number_rows(
        wary_spark.createDataFrame([(value,) for value in values], "value long"),
        ["value"],
        start=2**40,
    )
    assert len(numbered.inputFiles()) > 1
    assert sorted_tuples(numbered, "position", "value") == list(
        enumerate(sorted(values), start=2**40)
    )
    assert number_rows(wary_spark.range(0), ["id"]).isEmpty()


@pytest.mark.parametrize("end_inclusive", [False, True])
@pytest.mark.parametrize("long_history", [None, 10])
def test_point_in_time_join_is_unchanged_by_history_bucketing(
    wary_spark, rng, long_history, end_inclusive
):
    def at_hour(offset):
        return datetime(2024, 3, 25) + timedelta(hours=offset)

    starts = [rng.randint(0, 300) for _ in range(120)]
    periods = [
        (
            n,
            random_skewed_key(rng),
            at_hour(start),
            at_hour(start + rng.choice([-1, 0, 2, 5, 400])),
        )
        for n, start in enumerate(starts)
    ]
    points = [
        (n, random_skewed_key(rng), at_hour(rng.randint(-20, 330))) for n in range(200)
    ]
    joined = join_valid_at(
        wary_spark.createDataFrame(points, "point long, key long, time timestamp_ntz"),
        wary_spark.createDataFrame(
            periods,
            "period long, key long, from_date timestamp_ntz, end_date timestamp_ntz",
        ),
        ["key"],
        "time",
        "left",
        end_inclusive=end_inclusive,
        long_history=long_history,
    )

    def find_matching_periods(key, time):
        return [
            period
            for period, period_key, start, end in periods
            if key is not None
            and key == period_key
            and start <= time
            and (time < end or (end_inclusive and time == end))
        ]

    assert sorted_tuples(joined, "point", "period") == [
        (n, period)
        for n, key, time in points
        for period in find_matching_periods(key, time) or [None]
    ]


@pytest.mark.parametrize("session", ["spark", "wary_spark"])
def test_merge_periods_returns_maximal_contiguous_intervals(request, rng, session):
    def at_day(offset):
        return datetime(2024, 1, 1) + timedelta(days=offset)

    spans = [
        (random_skewed_key(rng), start, start + rng.randint(-1, 4))
        for start in rng.choices(range(90), k=80)
    ] * 2
    periods = request.getfixturevalue(session).createDataFrame(
        [(key, at_day(start), at_day(end)) for key, start, end in spans],
        "key long, from_date timestamp_ntz, end_date timestamp_ntz",
    )
    covered_days = {
        (key, offset) for key, start, end in spans for offset in range(start, end)
    }
    expected = [
        (
            key,
            at_day(start),
            at_day(
                next(end for end in range(start, 99) if (key, end) not in covered_days)
            ),
        )
        for key, start in covered_days
        if (key, start - 1) not in covered_days
    ]
    assert Counter(merge_periods(periods, ["key"]).collect()) == Counter(expected)


def test_active_spans_are_start_exclusive_and_end_inclusive(wary_spark):
    spans = wary_spark.createDataFrame(
        [(1, 10, None, 5), (1, 11, 3, None), (2, 12, 4, 4), (None, 13, None, None)],
        "key long, id long, since long, until long",
    )
    df = wary_spark.createDataFrame(
        [(1, 3), (1, 4), (1, 5), (1, 6), (2, 7), (None, 8)], "key long, seq long"
    )
    result = count_active_spans(df, spans, "key", "present", sole="id")
    expected = [
        (3, 1, 10),
        (4, 2, None),
        (5, 2, None),
        (6, 1, 11),
        (7, 0, None),
        (8, 0, None),
    ]
    assert sorted_tuples(result, "seq", "present", "id") == expected


def test_apply_changes_updates_only_specified_columns(spark):
    target = spark.createDataFrame(
        [(key, "a", "b", None) for key in (1, 2, 3, 4)],
        "id long, x string, y string, last long",
    )
    changes = spark.createDataFrame(
        [
            (1, 10, "UPDATE", "new", "ignored", ["x"]),
            (1, 11, "UPDATE", "ignored", None, ["y"]),
            (2, 12, "DELETE", None, None, None),
            (3, 13, "DELETE", None, None, None),
            (3, 14, "INSERT", "again", None, None),
        ],
        "id long, seq long, action string, x string, y string, named array<string>",
    )
    result = apply_changes(target, changes, ["id"], "last")
    assert sorted_tuples(result, "*") == [
        (1, "new", None, 11),
        (3, "again", None, 14),
        (4, "a", "b", None),
    ]


def test_nested_set_rollup_handles_invalid_and_extreme_bounds(wary_spark, rng):
    bounds = [None, -(2**63), 2**63 - 1, 70_000, -70_000, *range(-6, 20)]
    nodes = [
        (
            n,
            random_skewed_key(rng),
            rng.choice(bounds),
            rng.choice(bounds),
            rng.randint(0, 9),
        )
        for n in range(150)
    ]
    result = roll_up_nested_sets(
        wary_spark.createDataFrame(
            nodes, "id long, tree long, lft long, rgt long, value long"
        )
    )

    def contains(outer, inner):
        return (
            None not in outer + inner
            and outer[1] == inner[1]
            and outer[2] < inner[2]
            and outer[3] > inner[3]
        )

    expected = []
    for node in nodes:
        descendant_values = [other[4] for other in nodes if contains(node, other)]
        expected.append(
            (
                node[0],
                sum(contains(other, node) for other in nodes),
                len(descendant_values),
                sum(descendant_values),
            )
        )
    assert (
        sorted_tuples(result, "id", "depth", "descendants", "value_below") == expected
    )


def test_parent_chain_rollup_handles_deep_trees_and_cycles(spark, rng):
    edges = {n: n - 1 for n in range(70)}
    edges |= {100 + n: 100 + (n + 1) % 37 for n in range(37)} | {
        200: 200,
        201: 202,
        202: 201,
        203: None,
    }
    for n in range(300, 420):
        edges[n] = rng.choice([rng.choice(list(edges)), n - 1])
    random_ids = dict(zip([-1, 299, *edges], rng.sample(range(10**4), len(edges) + 2)))
    parents = {
        random_ids[node]: random_ids.get(parent) for node, parent in edges.items()
    }
    rows = [(node, parent, node % 7) for node, parent in parents.items()]
    result = roll_up_chains(
        spark.createDataFrame(rows, "id long, parent long, value long")
    )

    subtree_depths = {node: {} for node in parents}
    in_cycle = {}
    for start in parents:
        node, depth = start, 0
        while node in parents and start not in subtree_depths[node]:
            subtree_depths[node][start] = depth
            node, depth = parents[node], depth + 1
        in_cycle[start] = node == start
    assert sorted_tuples(result, "id", "size", "height", "total", "in_loop") == [
        (
            node,
            len(subtree),
            max(subtree.values()),
            sum(member % 7 for member in subtree),
            in_cycle[node],
        )
        for node, subtree in sorted(subtree_depths.items())
    ]


@pytest.mark.parametrize(("min_baskets", "large_basket"), [(3, 1000), (3, 5), (1, 5)])
def test_frequent_pair_counts_are_exact_with_large_baskets(
    spark, rng, min_baskets, large_basket
):
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 35, 22, 12, *(rng.randint(1, 6) for _ in range(60))]
    ]
    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    pairs = frequent_pairs(
        spark.createDataFrame(basket_items, "basket long, item long"),
        min_baskets,
        large_basket,
    )
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    assert sorted_tuples(pairs, "*") == sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    )


def test_integrity_checks_ignore_nulls(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (None, 2)], "a long, b long")
    assert sorted_tuples(find_orphans(df, df.filter("b = 1"), ["a", "b"]), "*") == [
        (1, 2, 2)
    ]
    assert sorted_tuples(find_duplicates(df, ["a"]), "*") == [(1, 3)]
    assert sorted_tuples(find_violations(df, {"rising": "a < b"}), "*") == [
        (1, 1, "rising")
    ]


def test_filter_new_rows_includes_previously_skipped_rows(spark):
    assert sorted_tuples(
        filter_new_rows(spark.range(3, 9), spark.range(7).filter("id <> 4"), "id"), "id"
    ) == [(4,), (7,), (8,)]
