"""Compare operators that parallelize a single key across tasks against sequential implementations."""

import random
from decimal import Decimal

import pytest

from servery.catalog.families.items import BUNDLE_SLOTS, PRICE_SLOTS
from servery.catalog.families.lists import BundleList, PriceList
from servery.operators.lanes import LANE
from servery.operators.replay import replay
from servery.operators.searching import first_at_least
from servery.sources.scratch import stage
from tests.support.rows import assert_same_rows, select_columns, rows_of

COMMAND_SCHEMA = (
    "seq bigint, action string, menu_id bigint, item_id bigint, weight bigint, price decimal(6,2), "
    "old_price decimal(6,2), item_found boolean, weighted int, refusal string"
)


def test_first_at_least_matches_linear_search(spark):
    rng = random.Random(34)
    entries = [
        (key, seq, rng.randrange(100))
        for key in (1, None)
        for seq in rng.sample(range(-90, 200), 120)
    ]
    queries = [
        (rng.choice([1, 2, None]), rng.randrange(-99, 210), rng.randrange(60, 101))
        for _ in range(300)
    ]
    entries_df = stage(spark.createDataFrame(entries, "key int, seq bigint, value int"))
    queries_df = spark.createDataFrame(queries, "key int, start bigint, floor int")
    results = first_at_least(
        queries_df, entries_df, "key", "start", "floor", bits=3
    ).collect()
    assert len(results) == len(queries)
    for key, start, threshold, actual_seq in results:
        matching_seqs = (
            seq
            for entry_key, seq, value in entries
            if entry_key == key and seq >= start and value >= threshold
        )
        assert actual_seq == min(matching_seqs, default=None)


def price_command(rng, chain):
    price, old_price = (Decimal(3 * chain + rng.randrange(3)) for _ in range(2))
    return {
        "action": rng.choice(["INSERT", "UPDATE", "DELETE"]),
        "item_id": 1,
        "price": price,
        "old_price": old_price,
    }


def bundle_command(rng, chain):
    item_id, weight = (3 * chain + rng.randrange(3) for _ in range(2))
    return {
        "action": rng.choice(["INSERT", "DELETE"]),
        "menu_id": 1,
        "item_id": item_id,
        "weight": weight,
    }


@pytest.mark.parametrize(
    ("machine", "slots", "command", "schema"),
    [
        (
            PriceList,
            PRICE_SLOTS,
            price_command,
            "item_id long, price decimal(6,2), first_price decimal(6,2)",
        ),
        (
            BundleList,
            BUNDLE_SLOTS,
            bundle_command,
            "menu_id long, weight long, item_id long",
        ),
    ],
    ids=["prices", "bundles"],
)
def test_parallel_replay_of_single_list_matches_sequential_replay(
    wary_spark, machine, slots, command, schema
):
    rng = random.Random(35)
    common_fields = {"item_found": True, "weighted": 0, "refusal": None}
    commands = [
        common_fields | command(rng, rng.randrange(20)) | {"seq": seq}
        for seq in range(400)
    ]
    state_df = wary_spark.sql(
        f"SELECT inline(array(CAST(struct(1, 2, 9) AS struct<{schema}>)))"
    )
    sequential_machine = machine(rows_of(state_df))
    expected = [sequential_machine.apply(cmd) for cmd in commands]

    events_df = wary_spark.createDataFrame(commands, COMMAND_SCHEMA)
    outcome_schema = f"seq bigint, outcome string, {LANE} bigint"
    final_state, outcomes = map(
        rows_of,
        replay(
            state_df,
            events_df,
            state_df.columns[:1],
            machine,
            outcome_schema,
            slots=slots,
        ),
    )
    assert_same_rows(
        final_state, select_columns(sequential_machine.rows(), *state_df.columns)
    )
    assert_same_rows(
        select_columns(outcomes, "seq", "outcome"),
        select_columns(expected, "seq", "outcome"),
    )
    assert len({outcome[LANE] for outcome in outcomes}) > 10
