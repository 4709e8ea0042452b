"""Replay ordered events against per-key state, for rules that window functions cannot express.

Some rules are inherently sequential: whether an event applies depends on which earlier events were applied.
Spark partitions and sorts state and events by key, and a Python state machine processes each key.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from servery.functions.sql import exprs
from servery.operators.joins import lookup_null_safe, union_all
from servery.operators.lanes import LANE, Slots, assign_lanes
from servery.operators.ordering import running_by_seq
from servery.operators.replay_task import StateMachine, walk_partition
from servery.operators.sizing import HotKeys, find_hot_keys
from servery.sources.scratch import stage

# Maximum number of events per key in a single task.
WAVE_SIZE = 250_000

# Splitting a key's replay costs about a dozen jobs, so it only pays off above this multiple of the hot key threshold.
SPLIT_FACTOR = 25


def replay(
    state: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    machine: Callable[[list[dict]], StateMachine],
    verdict_schema: str,
    horizon: str = "min(seq)",
    relevant: str = "true",
    wave_size: int = WAVE_SIZE,
    hot: HotKeys | None = None,
    slots: Slots | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Apply each key's events in `seq` order and return the resulting state and one verdict per event.

    State rows are sent to Python only if their key has events and they satisfy `relevant`, a predicate
    that may reference `horizon`, an aggregate over those events. Other rows pass through unchanged.

    If `slots` is given, heavily skewed keys are split into lanes (sub-partitions), and an event gets one
    verdict per lane it is routed to. A key or lane with more than `wave_size` events is replayed in batches,
    each starting from the previous batch's staged state. This bounds task memory and the recomputation
    needed after an executor failure. Pass `hot` if the events have already been staged and counted.
    """
    if hot is None:
        events = stage(events)
        hot = find_hot_keys(events, keys, SPLIT_FACTOR)
    if slots and hot.condition:
        state, events = assign_lanes(state, events, keys, slots, hot.condition)
        state, verdicts = replay(
            state,
            events,
            [*keys, LANE],
            machine,
            verdict_schema,
            horizon,
            relevant,
            wave_size,
        )
        return state.drop(LANE), verdicts

    final_states, verdicts = [], []
    needs_replay = f"coalesce(_has_events AND ({relevant}), false)"
    for batch in _split_event_batches(events, keys, hot, wave_size):
        horizons = batch.groupBy(*keys).agg(
            *exprs(f"{horizon} AS horizon", "true AS _has_events")
        )
        joined = lookup_null_safe(state, horizons, keys)
        if verdicts:
            # A key with no events in this batch has none in later batches, so its state is final.
            final_states.append(
                joined.where("_has_events IS NULL").selectExpr(*state.columns)
            )
            joined = stage(joined.where("_has_events"))
        new_state, batch_verdicts = _fold(
            joined.where(needs_replay).selectExpr(*state.columns),
            batch,
            keys,
            machine,
            verdict_schema,
        )
        state = (
            joined.where(f"NOT {needs_replay}")
            .selectExpr(*state.columns)
            .unionByName(new_state)
        )
        verdicts.append(batch_verdicts)
    return union_all([*final_states, state]), union_all(verdicts)


def _split_event_batches(
    events: DataFrame, keys: Sequence[str], hot: HotKeys, size: int
) -> list[DataFrame]:
    if hot.busiest <= size:
        return [events]
    ranked = stage(running_by_seq(events, keys, hot=hot, _rank=("sum", "1")))
    return [
        ranked.where(f"_rank BETWEEN {n} AND {n + size - 1}").drop("_rank")
        for n in range(0, hot.busiest, size)
    ]


def _fold(
    state: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    machine: Callable,
    verdict_schema: str,
) -> tuple[DataFrame, DataFrame]:
    state_type = StructType(
        [StructField(field.name, field.dataType) for field in state.schema]
    )
    schema = (
        StructType()
        .add("state", state_type)
        .add("verdict", StructType.fromDDL(verdict_schema))
    )
    key = f"struct({', '.join(keys)}) AS key"
    rows = union_all(
        [
            state.selectExpr(key, "struct(*) AS state"),
            events.selectExpr(key, "struct(*) AS event"),
        ]
    )
    sorted_rows = rows.repartition("key").sortWithinPartitions("key", "event.seq")
    result = stage(
        sorted_rows.mapInArrow(
            partial(walk_partition, machine, to_arrow_schema(schema)), schema
        )
    )
    new_state, verdicts = (
        result.where(f"{column} IS NOT NULL").selectExpr(f"{column}.*")
        for column in schema.names
    )
    return new_state, verdicts
