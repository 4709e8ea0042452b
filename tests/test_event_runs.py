"""Compare compacted runs of synthetic events with a reference model that applies events sequentially."""

import random
import time
from datetime import datetime
from decimal import Decimal

import pytest

from servery.model.dimensions import CUSTOM_ITEMS, EXTRA_ITEMS, ITEMS, MENUS, SELECTIONS
from servery.model.tables import TABLES
from servery.operators import replay
from servery.operators.lanes import LANE
from servery.operators.sizing import find_hot_keys
from servery.sources.scratch import stage
from servery.warehouse.decoding import decode_events, typed_events
from servery.warehouse.event_runs import fold_update_runs, expand_partial_keys
from servery.warehouse.key_history import KeyHistory
from servery.warehouse.merging import Merge, merge_dimension, reserve_keys
from tests.support.events import make_change_event, make_feed_records
from tests.support.feed_model import OPEN_END, FeedModel
from tests.support.rows import assert_same_rows, select_columns, rows_of

# Sampling weights for UPDATE, INSERT and DELETE, in that order.
UPDATE_HEAVY_WEIGHTS = (30, 3, 1)
DELETE_HEAVY_WEIGHTS = (2, 3, 9)


def make_typed_events(spark, dimension, payloads):
    return stage(
        typed_events(decode_events(make_feed_records(spark, payloads)), dimension)
    )


def random_value(rng, field):
    return rng.randrange(4) if field.endswith("_id") else rng.randrange(100)


@pytest.fixture
def replayed(monkeypatch):
    """Capture the DataFrame of events passed to Python in each replay."""
    captured_dfs, original_fold = [], replay._fold
    monkeypatch.setattr(
        replay,
        "_fold",
        lambda *args: captured_dfs.append(args[1]) or original_fold(*args),
    )
    return captured_dfs


def random_event(rng, dimension, month, weights):
    """Generate a change event. Partial keys are common, and about one in twelve menu updates sets the menu type."""
    action = rng.choices(["UPDATE", "INSERT", "DELETE"], weights)[0]
    key_fields = (
        dimension.natural_key
        if action == "INSERT"
        else rng.choice(dimension.key_shapes)
    )
    field_probs = {
        field: 0.08 if field.endswith("_id") else 0.4
        for field in dimension.value_fields
    }
    value_fields = [
        field
        for field, prob in field_probs.items()
        if action == "INSERT" or rng.random() < prob
    ]
    key, values = (
        {field: str(random_value(rng, field)) for field in fields}
        for fields in (key_fields, value_fields)
    )
    return make_change_event(month, action, dimension.name, key, **values)


@pytest.mark.parametrize(
    ("dimension", "odds"),
    [
        (MENUS, UPDATE_HEAVY_WEIGHTS),
        (SELECTIONS, UPDATE_HEAVY_WEIGHTS),
        (EXTRA_ITEMS, UPDATE_HEAVY_WEIGHTS),
        (MENUS, DELETE_HEAVY_WEIGHTS),
        (SELECTIONS, DELETE_HEAVY_WEIGHTS),
    ],
    ids=[
        "menus",
        "selections",
        "extras",
        "menus mostly deleted",
        "selections mostly deleted",
    ],
)
def test_event_compaction_preserves_versions_and_outcomes(wary_spark, dimension, odds):
    rng = random.Random(31)
    month_offsets = [0] * (20 if odds is UPDATE_HEAVY_WEIGHTS else 2) + [-2, 1]
    months = [
        min(max(1 + seq // 50 + rng.choice(month_offsets), 1), 12) for seq in range(500)
    ]
    payloads = [random_event(rng, dimension, month, odds) for month in months]
    existing_rows = [
        {field: random_value(rng, field) for field in dimension.key_fields}
        | {
            "member_id": member_id,
            "from_date": datetime(2024, rng.randint(1, 4), 1),
            "end_date": OPEN_END,
        }
        for member_id in range(9)
    ]
    existing_rows[0][dimension.natural_id] = None
    assert_merge_matches_model(wary_spark, dimension, existing_rows, payloads)


def assert_merge_matches_model(spark, dimension, existing_rows, payloads):
    table = TABLES[dimension.versions_table]
    existing_rows = [dict.fromkeys(table.columns) | row for row in existing_rows]
    change_log = [
        {"seq": seq, "stage": "feed", "content": payload}
        for seq, payload in enumerate(payloads, 1)
    ]
    model = FeedModel(
        [row | {"dimension": dimension.name} for row in existing_rows], change_log
    )

    events = reserve_keys(dimension, make_typed_events(spark, dimension, payloads), 8)
    parents = {
        parent: Merge.unchanged(TABLES[parent.versions_table].empty(spark))
        for parent in dimension.parents
    }
    versions = stage(spark.createDataFrame(existing_rows, table.ddl))
    merge = merge_dimension(dimension, versions, events, 8, parents, few_at_once=1)
    columns = ("seq", "from_date", "end_date", *dimension.columns)
    assert_same_rows(
        select_columns(rows_of(merge.versions), *columns),
        select_columns(model.all_versions(), *columns),
    )
    outcomes = rows_of(merge.verdicts)
    for event in model.events:
        event_outcomes = [row for row in outcomes if row["seq"] == event["seq"]]
        outcome = min((row["outcome"] for row in event_outcomes), default="no_match")
        assert (outcome, sum(row["reached"] for row in event_outcomes)) == (
            event["outcome"],
            event["reached"],
        )


def test_menu_type_updates_with_same_timestamp_compact_to_one_event_per_menu(spark):
    renames = [
        make_change_event(
            2, "UPDATE", MENUS.name, {"original_mt_id": "1"}, mt_name=str(n)
        )
        for n in range(1000)
    ]
    menus = spark.range(1000).selectExpr(
        "id AS original_menu_id", "1L AS original_mt_id"
    )
    expanded = expand_partial_keys(
        MENUS, menus, make_typed_events(spark, MENUS, renames)
    ).events
    assert expanded.groupBy("seq", "mt_name").count().collect() == [(1000, "999", 1000)]


def test_menu_type_deletes_compact_to_at_most_three_events_per_menu(spark, replayed):
    months = [1] * 600 + [1 + n // 40 for n in range(400)]
    deletes = [
        make_change_event(month, "DELETE", MENUS.name, {"original_mt_id": "1"})
        for month in months
    ]
    base_version = {"original_mt_id": 1, "end_date": OPEN_END}
    starts = (datetime(2024, 1 + member_id % 9, 1) for member_id in range(1000))
    existing_rows = [
        base_version | {"member_id": n, "original_menu_id": n, "from_date": start}
        for n, start in enumerate(starts)
    ]
    assert_merge_matches_model(spark, MENUS, existing_rows, deletes)
    assert replayed[0].count() <= 3000


def test_hot_key_corrections_bypass_replay_and_match_model(wary_spark, replayed):
    rng, payloads = random.Random(32), []
    for seq in range(900):
        action = rng.choices(["UPDATE", "INSERT", "DELETE"], [60, 1, 1])[0]
        fields = [
            field
            for field in CUSTOM_ITEMS.attributes
            if action == "INSERT" or rng.random() < 0.2
        ]
        values = {
            field: "" if field == "subtitle" and seq % 2 else str(seq)
            for field in fields
        }
        month, key = 1 + seq // 75, {
            "original_item_id": str(rng.choice([0, 0, rng.randrange(40)]))
        }
        payload = make_change_event(
            rng.choice([month, month, rng.randint(1, month)]),
            action,
            CUSTOM_ITEMS.name,
            key,
            **values,
        )
        payloads.append(
            payload.replace(
                ".01 00", f".{rng.randint(10, 28) if action == 'UPDATE' else 28} 00"
            )
        )
    periods = [
        (1, datetime(2024, 3, 15)),
        (2, OPEN_END),
        (3, OPEN_END),
        (4, datetime(2024, 4, 1)),
    ]
    existing_rows = [
        {
            "member_id": month,
            "original_item_id": 0,
            "from_date": datetime(2024, month, 1),
            "end_date": end,
        }
        for month, end in periods
    ]
    assert_merge_matches_model(wary_spark, CUSTOM_ITEMS, existing_rows, payloads)
    assert replayed[0].filter("original_item_id = 0").count() < 60


@pytest.mark.parametrize("all_repriced", [False, True])
def test_item_replay_is_partitioned_by_price_chain_and_matches_model(
    wary_spark, replayed, all_repriced
):
    rng = random.Random(33)
    item_key = {"original_item_id": "1"}
    payloads = []
    for seq in range(400):
        action, chain_id = rng.choices(["UPDATE", "INSERT", "DELETE"], [6, 3, 1])[
            0
        ], rng.randrange(20)
        price, new_price = (f"{chain_id}.{rng.randrange(3)}" for _ in range(2))
        values = {"name": rng.choice("ab"), "allergenes": "0"} | (
            {"price": new_price} if seq % 3 == 1 else {}
        )
        has_partial_key = (seq % 21 == 0 and action != "INSERT") or (
            all_repriced and seq == 202
        )
        month = max(1 + seq // 40 - (seq % 7 == 0), 1)
        key = item_key if has_partial_key else item_key | {"price": price}
        payloads.append(
            make_change_event(
                month, "UPDATE" if seq == 202 else action, ITEMS.name, key, **values
            )
        )
    base_version = {
        "original_item_id": 1,
        "from_date": datetime(2024, 1, 1),
        "end_date": OPEN_END,
    }
    existing_rows = [
        base_version | {"member_id": n, "price": price}
        for n, price in enumerate([None, Decimal(1), Decimal(99)])
    ]
    assert_merge_matches_model(wary_spark, ITEMS, existing_rows, payloads)
    partition_sizes = [
        event_count for _, event_count in replayed[0].groupBy(LANE).count().collect()
    ]
    assert (
        len(partition_sizes) == 1
        if all_repriced
        else max(partition_sizes) < 130 and sum(partition_sizes) <= 800
    )


def test_hot_key_updates_compact_to_one_event_before_replay(spark):
    key = {"original_exitem_id": "1"}
    renames = [
        make_change_event(1 + n // 300, "UPDATE", EXTRA_ITEMS.name, key, name=str(n))
        for n in range(3000)
    ]
    events = make_typed_events(spark, EXTRA_ITEMS, renames).selectExpr(
        "*", "true AS has_parents"
    )
    compacted = fold_update_runs(
        EXTRA_ITEMS, events, find_hot_keys(events, EXTRA_ITEMS.identity)
    )
    assert compacted.events.select("seq", "name").collect() == [(3000, "2999")]


def test_key_history_scales_linearly_with_prices_per_item():
    def measure_cpu_seconds(price_count):
        fields = ITEMS.natural_key
        history = KeyHistory(
            [],
            columns=fields,
            natural_key=fields,
            key_fields=fields,
            back_dated=False,
            skips_unchanged=True,
        )
        start_time = time.thread_time()
        for month, action in enumerate(["INSERT", "DELETE", "INSERT"], 1):
            for price in range(price_count):
                key = {
                    "original_item_id": 1,
                    "price": price,
                    "key_original_item_id": 1,
                    "key_price": price,
                }
                event = {
                    "seq": 1,
                    "member_id": 1,
                    "action": action,
                    "event_time": datetime(2024, month, 1),
                }
                assert (
                    history.apply(key | event | {"has_parents": True})["reached"] == 1
                )
        return time.thread_time() - start_time

    assert measure_cpu_seconds(32_000) < 64 * measure_cpu_seconds(2000)
