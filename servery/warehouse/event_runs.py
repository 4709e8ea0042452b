"""Compact runs of change events into single events before a replay, and expand the results afterwards.

Both compaction strategies use running aggregates and joins, so the work is distributed across tasks even
when events are skewed towards one key, type or group.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from servery.functions.sql import all_true_names, exprs
from servery.model.dimensions import Dimension
from servery.operators.joins import lookup_null_safe, union_all
from servery.operators.ordering import running_by_seq
from servery.operators.periods import IS_OPEN
from servery.operators.searching import first_at_least
from servery.operators.sizing import HotKeys
from servery.sources.scratch import stage

# Up to this many deletes or same-timestamp updates per partial key are fanned out to its members without compaction.
MAX_UNCOMPACTED_UPDATES = 8

# Sentinel `seq` for versions that were stored before any event.
MIN_SEQ = f"{-(2**63)}L"


@dataclass(frozen=True)
class CompactedEvents:
    """Events to replay, and a function that maps the resulting versions and outcomes back to the original events."""

    events: DataFrame
    unfold: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]] = (
        lambda trail, verdicts: (trail, verdicts)
    )


def expand_partial_keys(
    dimension: Dimension,
    versions: DataFrame,
    events: DataFrame,
    max_uncompacted: int = MAX_UNCOMPACTED_UPDATES,
) -> CompactedEvents:
    """Fan out events keyed only by a menu type, group or selection to every full key they may match.

    Consecutive updates with the same timestamp produce a single version and all match the same versions.
    Each key therefore gets one event with their net patch per segment, which is a run that no other event
    for that key interrupts.

    A version can be closed only once, so an as-of join finds the first delete that matches it. The deletes
    in between are no-ops with the same outcome, so they are also compacted to one event per segment.
    """
    identity = dimension.identity
    partial_keys = [
        alt_key[0]
        for alt_key in dimension.other_keys
        if not set(identity) <= set(alt_key)
    ]
    if not partial_keys:
        return CompactedEvents(events)

    def key_struct(column: str, value: str) -> str:
        return f"IF({value} IS NULL, NULL, struct('{column}' AS half, CAST({value} AS bigint) AS value))"

    # A partial key outside the identity is mutable: updating it reassigns all its members to the new value.
    mutable_key = next(
        (column for column in partial_keys if column in dimension.attributes), None
    )
    has_full_key = " AND ".join(f"{column} IS NOT NULL" for column in identity)
    full_key_events = events.filter(has_full_key)
    partial_key_events = events.filter(f"NOT ({has_full_key})").selectExpr(
        f"* EXCEPT ({', '.join(identity)})",
        f"coalesce({', '.join(key_struct(column, f'key_{column}') for column in partial_keys)}) AS reach",
        f"{key_struct(partial_keys[0], f'nullif({mutable_key}, key_{mutable_key})' if mutable_key else 'NULL')} AS moved_to",
        "IF(action = 'DELETE', NULL, event_time) AS instant",
    )
    counts = partial_key_events.groupBy("reach", "instant").agg(
        *exprs("count(*) AS events", "count(moved_to) AS moves")
    )
    max_group_size, key_changes, has_deletes = counts.selectExpr(
        "max(events)", "sum(moves)", "bool_or(instant IS NULL)"
    ).first()
    if not max_group_size:
        return CompactedEvents(full_key_events)

    explode_keys = f"explode(array_compact(array({', '.join(key_struct(column, column) for column in partial_keys)}))) AS reach"
    keys = union_all(
        df.selectExpr(*identity, explode_keys) for df in (versions, full_key_events)
    )
    if key_changes:
        reassigned = keys.join(
            _key_change_closure(partial_key_events), "reach"
        ).selectExpr(*identity, "moved_to AS reach")
        keys = keys.unionByName(reassigned)
    if max_group_size <= max_uncompacted:
        return CompactedEvents(
            union_all(
                [
                    full_key_events,
                    partial_key_events.join(keys.distinct(), "reach").select(
                        events.columns
                    ),
                ]
            )
        )

    ordered = stage(
        _with_cumulative_patch(
            dimension,
            partial_key_events,
            ["reach"],
            previous=("last", "struct(seq, instant)"),
        )
    )
    keys = stage(keys.distinct())
    ends = stage(
        _segment_ends(
            identity,
            keys,
            ordered,
            full_key_events,
            halves_interact=len(partial_keys) > 1,
        )
    )
    if has_deletes:
        starts = [
            versions.filter(IS_OPEN).selectExpr(
                *identity, f"{MIN_SEQ} AS seq", "from_date AS instant"
            ),
            full_key_events.filter("action <> 'DELETE'").selectExpr(
                *identity, "seq", "event_time AS instant"
            ),
            ends.join(ordered.select("seq", "instant").dropna(), "seq").drop("reach"),
        ]
        ends = stage(
            ends.unionByName(
                _first_delete_boundaries(identity, keys, ordered, union_all(starts))
            ).distinct()
        )
    segments = running_by_seq(ends, [*identity, "reach"], after=("last", "seq")).drop(
        "reach"
    )
    compacted = _apply_cumulative_patch(
        dimension,
        segments.join(ordered, "seq"),
        lambda net: f"after IS NULL OR {net}.seq > after",
    )
    return CompactedEvents(
        union_all([full_key_events, compacted.select(*events.columns, "after")]),
        partial(_expand_segments, ordered),
    )


def fold_update_runs(
    dimension: Dimension, events: DataFrame, hot: HotKeys
) -> CompactedEvents:
    """Compact each run of a hot key's unconditional updates into its last on-time update.

    For forward-only dimensions. Within a run, an update applies to a version if and only if its event time
    is at or after both the version's start and the event times of all earlier updates. The replay closes the
    version at the run's last event time and opens the final one; expansion then splits the closed version
    to restore the intermediate versions.
    """
    filter_fields = [
        field for field in dimension.key_fields if field not in dimension.identity
    ]
    is_unconditional = " AND ".join(
        [
            "action = 'UPDATE'",
            "has_parents",
            *(f"key_{field} IS NULL" for field in filter_fields),
        ]
    )
    run_key = [*dimension.identity, "run"]
    run_id_agg = ("sum", f"IF({is_unconditional}, 0, 1)")
    with_run_id = running_by_seq(
        events.filter(hot.condition), dimension.identity, hot=hot, run=run_id_agg
    )
    with_max_time = running_by_seq(
        stage(with_run_id.filter(is_unconditional)),
        run_key,
        latest=("max", "event_time"),
    )
    updates = stage(
        with_max_time.selectExpr(
            "* EXCEPT (latest)", "coalesce(event_time >= latest, true) AS in_time"
        )
    )
    cumulative = stage(
        _with_cumulative_patch(dimension, updates.filter("in_time"), run_key)
    )
    steps = stage(
        running_by_seq(
            cumulative, run_key, descending=True, next_time=("last", "event_time")
        )
    )

    patch_times = f"array_compact(array({', '.join(f'net_{column}.event_time' for column in dimension.patched)}))"
    last_updates = _apply_cumulative_patch(
        dimension, steps.filter("next_time IS NULL"), lambda net: "true"
    )
    other_events = events.filter(f"NOT ({hot.condition} AND {is_unconditional})")
    compacted = union_all(
        [
            other_events,
            last_updates.selectExpr(*events.columns, f"{patch_times} AS named_at"),
        ]
    )
    return CompactedEvents(
        compacted, partial(_expand_update_runs, dimension, updates, steps)
    )


def _with_cumulative_patch(
    dimension: Dimension,
    events: DataFrame,
    keys: Sequence[str],
    **extra_aggs: tuple[str, str],
) -> DataFrame:
    """Add `net_<column>`: the seq, time and value of the key's last write to the column, up to and including this event."""
    writes = {
        column: f"IF(array_contains(named, '{column}'), struct(seq, event_time, {column} AS value), NULL)"
        for column in dimension.patched
    }
    with_previous = running_by_seq(
        events,
        keys,
        **{f"old_{name}": ("last", expr) for name, expr in writes.items()},
        **extra_aggs,
    )
    net_exprs = [
        f"coalesce({expr}, old_{name}) AS net_{name}" for name, expr in writes.items()
    ]
    return with_previous.selectExpr(*events.columns, *extra_aggs, *net_exprs)


def _apply_cumulative_patch(
    dimension: Dimension, events: DataFrame, predicate: Callable[[str], str]
) -> DataFrame:
    """Replace each event's patch with the cumulative values that satisfy `predicate`."""
    patch_fields = all_true_names(
        {
            name: f"net_{name} IS NOT NULL AND ({predicate(f'net_{name}')})"
            for name in dimension.patched
        }
    )
    values = [f"net_{name}.value AS {name}" for name in dimension.patched]
    return events.selectExpr(
        f"* EXCEPT (named, {', '.join(dimension.patched)})",
        f"{patch_fields} AS named",
        *values,
    )


def _key_change_closure(partial_key_events: DataFrame) -> DataFrame:
    """Compute the transitive closure of partial key changes. Each iteration doubles the maximum path length."""
    paths = stage(partial_key_events.select("reach", "moved_to").dropna().distinct())
    previous_count = 0
    while (count := paths.count()) > previous_count:
        extended = (
            paths.toDF("reach", "via")
            .join(paths.toDF("via", "moved_to"), "via")
            .drop("via")
        )
        paths = stage(paths.unionByName(extended).distinct())
        previous_count = count
    return paths


def _segment_ends(
    identity: Sequence[str],
    keys: DataFrame,
    ordered: DataFrame,
    full_key_events: DataFrame,
    halves_interact: bool,
) -> DataFrame:
    """Split each partial key's events into segments per full key, and return the last `seq` of each segment.

    Events for different menu types affect different versions and need not interrupt each other, unless one
    reassigns members. Events for a pair's group and selection affect the same versions, so the partial key
    with fewer events sets the boundaries for both.
    """
    is_key_change = "moved_to IS NOT NULL"
    run_ends = [
        ordered.filter(
            f"{is_key_change} OR previous.instant IS DISTINCT FROM instant"
        ).select("reach", "previous.seq"),
        ordered.filter(is_key_change).select("reach", "seq"),
        ordered.groupBy("reach").agg(*exprs("max(seq) AS seq")),
    ]
    boundary_events = [
        full_key_events,
        keys.join(ordered.filter(is_key_change), "reach"),
    ]
    if halves_interact:
        event_counts = lookup_null_safe(
            keys, ordered.groupBy("reach").count(), ["reach"]
        )
        least_frequent = event_counts.groupBy(*identity).agg(
            *exprs("min(struct(`count`, reach)).reach AS reach")
        )
        boundary_events.append(least_frequent.join(ordered, "reach"))

    boundaries = union_all(df.select(*identity, "seq") for df in boundary_events)
    probes = lookup_null_safe(boundaries, keys, identity, "inner")
    merged = stage(
        union_all([probes, ordered.selectExpr("reach", "seq", "seq AS event")])
    )
    with_last_event = running_by_seq(
        merged, ["reach"], "event IS NULL", last_event=("last", "event")
    )
    split_points = with_last_event.filter("event IS NULL").selectExpr(
        *identity, "reach", "last_event AS seq"
    )
    return (
        union_all([keys.join(union_all(run_ends), "reach"), split_points])
        .filter("seq IS NOT NULL")
        .distinct()
    )


def _first_delete_boundaries(
    identity: Sequence[str], keys: DataFrame, ordered: DataFrame, starts: DataFrame
) -> DataFrame:
    """Return segment ends that isolate the first delete that follows each version start and is not dated before it."""
    deletes = ordered.filter("instant IS NULL").selectExpr(
        "reach", "seq", "event_time AS value", "previous"
    )
    matches = first_at_least(
        lookup_null_safe(starts, keys, identity, "inner"),
        deletes,
        "reach",
        "seq",
        "instant",
    )
    first_deletes = matches.selectExpr(*identity, "found AS seq").join(deletes, "seq")
    return first_deletes.selectExpr(
        *identity, "reach", "explode(array_compact(array(previous.seq, seq))) AS seq"
    )


def _expand_segments(
    ordered: DataFrame, trail: DataFrame, verdicts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Propagate each segment's outcome to its events with a reverse running sum of deltas at the segment boundaries."""
    deltas = (
        verdicts.selectExpr(
            "outcome", "reached", "stack(2, seq, 1, after, -1) AS (seq, sign)"
        )
        .groupBy("seq")
        .agg(
            *exprs(
                "sum(sign * reached) AS reached",
                "sum(sign * int(outcome = 'late')) AS late",
            )
        )
    )
    with_deltas = stage(
        ordered.select("reach", "seq").join(deltas, "seq", "left").fillna(0)
    )
    totals = running_by_seq(
        with_deltas,
        ["reach"],
        descending=True,
        more=("sum", "reached"),
        more_late=("sum", "late"),
    )
    outcome = "CASE WHEN reached + more > 0 THEN 'applied' WHEN late + more_late > 0 THEN 'late' ELSE 'no_match' END"
    partial_key_outcomes = totals.selectExpr(
        "seq", f"{outcome} AS outcome", "reached + more AS reached"
    )
    return trail, union_all(
        [verdicts.join(ordered, "seq", "left_anti"), partial_key_outcomes]
    )


def _expand_update_runs(
    dimension: Dimension,
    updates: DataFrame,
    steps: DataFrame,
    trail: DataFrame,
    verdicts: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    run_key = [*dimension.identity, "run"]
    run_ends = steps.filter("next_time IS NULL").selectExpr(
        *run_key, "seq AS ended_by", "event_time AS last_time"
    )
    closed_versions = stage(trail.join(run_ends, [*dimension.identity, "ended_by"]))

    net_columns = [f"net_{column}" for column in dimension.patched]
    intervals = steps.filter("next_time > event_time").selectExpr(
        *run_key, "seq AS step", "event_time", "next_time", *net_columns
    )
    splits = lookup_null_safe(intervals, closed_versions, run_key, "inner").filter(
        "event_time >= from_date"
    )
    overrides = {
        name: f"IF(net_{name}.event_time >= from_date, net_{name}.value, {name})"
        for name in dimension.patched
    }
    overrides |= {
        "from_date": "event_time",
        "end_date": "next_time",
        "seq": "step",
        "is_new": "true",
    }
    intermediate = splits.selectExpr(
        *(f"{overrides.get(name, name)} AS {name}" for name in trail.columns)
    )

    group_columns = [name for name in trail.columns if name != "end_date"]
    ends = union_all(
        [
            closed_versions.select(trail.columns),
            splits.selectExpr(*group_columns, "event_time AS end_date"),
        ]
    )
    truncated = (
        ends.groupBy(*group_columns)
        .agg(*exprs("min(end_date) AS end_date"))
        .filter("from_date < end_date")
    )
    unaffected = trail.join(
        run_ends, [*dimension.identity, "ended_by"], "left_anti"
    ).select(trail.columns)

    starts = closed_versions.groupBy("ended_by").agg(
        *exprs("collect_list(from_date) AS starts")
    )
    run_outcomes = run_ends.join(
        verdicts.withColumnRenamed("seq", "ended_by"), "ended_by"
    ).join(starts, "ended_by", "left")
    started_count = (
        "coalesce(array_size(filter(starts, start -> start <= event_time)), 0)"
    )
    expanded_outcomes = (
        lookup_null_safe(
            updates.select(*run_key, "seq", "event_time", "in_time"),
            run_outcomes,
            run_key,
            "inner",
        )
        .filter("seq <> ended_by")
        .selectExpr(
            "seq",
            "outcome",
            f"IF(in_time, IF(event_time = last_time, reached, {started_count}), 0) AS reached",
        )
        .selectExpr(
            "seq",
            "IF(reached = 0 AND outcome = 'applied', 'late', outcome) AS outcome",
            "reached",
        )
    )
    return union_all([unaffected, truncated, intermediate]), union_all(
        [verdicts, expanded_outcomes]
    )
