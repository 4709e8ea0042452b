"""Split a hot key's state and events into subpartitions (lanes) that can be replayed in parallel.

A key's state is divided into slots, such as the prices of an item, and each event affects one or two slots.
Slots are independent unless events or state rows link them, directly or transitively. Each connected
component of slots is therefore assigned to one lane, along with all its state rows and events.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.operators.components import connected_components
from servery.operators.joins import lookup_null_safe, union_all
from servery.operators.sizing import get_hot_key_threshold
from servery.sources.scratch import stage

LANE = "_lane"


class Slots(NamedTuple):
    """SQL expressions for the two slots affected by a state row and by an event. The second slot may be null.

    An event with a null first slot affects every slot independently and is replicated to all lanes. If such an
    event has a second slot, it links all slots to that one, so its key stays in a single lane.
    """

    of_state: tuple[str, str]
    of_event: tuple[str, str]


def assign_lanes(
    state: DataFrame, events: DataFrame, keys: Sequence[str], slots: Slots, is_hot: str
) -> tuple[DataFrame, DataFrame]:
    """Add `LANE` to state rows and events, capping the lanes per key so that replication at most doubles its events."""

    def with_node_ids(df: DataFrame, slot_exprs: tuple[str, str]) -> DataFrame:
        first, second = (
            f"IF(({slot}) IS NULL, NULL, xxhash64({', '.join(keys)}, string({slot})))"
            for slot in slot_exprs
        )
        return df.filter(is_hot).selectExpr(
            "*", f"{first} AS _first", f"{second} AS _second"
        )

    hot_state = with_node_ids(state, slots.of_state)
    hot_events = with_node_ids(events, slots.of_event)
    edges = union_all(
        df.selectExpr("_first AS a", "_second AS b") for df in (hot_state, hot_events)
    )
    components = connected_components(edges).toDF("_first", "_chain")

    max_lanes = f"count(_first) DIV (count_if(_first IS NULL) + {get_hot_key_threshold(events.sparkSession)}) + 1"
    lane_count_expr = F.expr(
        f"IF(bool_or(_first IS NULL AND _second IS NOT NULL), 1, {max_lanes}) AS _lanes"
    )
    lane_counts = stage(hot_events.groupBy(*keys).agg(lane_count_expr))

    def with_lane(df: DataFrame, hot_df: DataFrame, lane_expr: str) -> DataFrame:
        joined = lookup_null_safe(
            lookup_null_safe(hot_df, lane_counts, keys), components, ["_first"]
        )
        cold_df = df.filter(f"NOT ({is_hot})").selectExpr("*", f"0L AS {LANE}")
        return cold_df.unionByName(
            joined.selectExpr(*df.columns, f"{lane_expr} AS {LANE}")
        )

    component_lane_expr = (
        "coalesce(pmod(xxhash64(coalesce(_chain, _first)), _lanes), 0)"
    )
    event_lanes_expr = f"explode(IF(_first IS NULL, sequence(0L, _lanes - 1), array({component_lane_expr})))"
    return with_lane(state, hot_state, component_lane_expr), with_lane(
        events, hot_events, event_lanes_expr
    )
